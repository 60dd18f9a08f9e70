SELECT path, cleaned(path) AS clean_path, segment(path, 'pod') AS pod, segment(path, 'siteLuid') AS site,
       file_type(path) AS type_name, parts[1] AS y, parts[2] AS m, parts[3] AS d, parts[4] AS h,
       iso_text(hour_of(parts)) AS folder_time, NOT is_unsafe(path) AS is_safe
FROM (SELECT DISTINCT path, date_tuple(path) AS parts FROM source_listing WHERE path IS NOT NULL)
