SELECT event_type, file_count, readers IS NOT NULL AS covered, coalesce(readers, []) AS mapping_names
FROM (SELECT segment(path, 'eventType') AS event_type, count(*) AS file_count FROM stored_files GROUP BY 1)
LEFT JOIN (
    SELECT trimmed(event_type) AS event_type, list_sort(list(DISTINCT mapping_name)) AS readers
    FROM field_mappings GROUP BY 1
) USING (event_type)
WHERE event_type IS NOT NULL
