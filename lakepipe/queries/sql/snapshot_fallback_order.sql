SELECT path, entity_type, row_number() OVER (PARTITION BY entity_type ORDER BY parts DESC, path) AS candidate_no,
       entity_type IS NULL OR parts = max(parts) OVER (PARTITION BY entity_type) AS is_latest
FROM (SELECT path, segment(path, 'entityType') AS entity_type, date_tuple(path) AS parts FROM stored_files)
WHERE ends_with(file_name(path), '.parquet')
