WITH inputs AS (
    SELECT DISTINCT mapping_name, event_type FROM field_mappings WHERE mapping_name IN ('security_trail', 'job_timings')
), files AS (
    SELECT DISTINCT type_name AS event_type, path FROM listed WHERE dataset = 'activitylog' AND NOT unsafe
)
SELECT mapping_name, event_type, count(path) AS files_listed, count(line_count) AS files_copied,
       coalesce(sum(record_count), 0)::BIGINT AS rows_loaded
FROM inputs
LEFT JOIN files USING (event_type)
LEFT JOIN log_files USING (path)
LEFT JOIN (SELECT path, count(*) AS record_count FROM records GROUP BY path) USING (path)
GROUP BY ALL
