WITH placed AS (
    SELECT path, unnest(['eventType', 'entityType']) AS path_key,
           piece_no(path, 'y') < unnest([piece_no(path, 'eventType'), piece_no(path, 'entityType')]) AS is_date_first
    FROM stored_files
    WHERE NOT starts_with(file_name(path), '.')
)
SELECT path_key, count(*) FILTER (is_date_first) AS date_first_files,
       count(*) FILTER (NOT is_date_first) AS type_first_files,
       CASE WHEN bool_and(is_date_first) THEN 'date_first'
            WHEN NOT bool_or(is_date_first) THEN 'type_first' END AS layout,
       min(path) FILTER (NOT is_date_first) AS conflict_example
FROM (VALUES ('eventType'), ('entityType')) AS path_keys (path_key)
LEFT JOIN placed USING (path_key)
GROUP BY path_key
