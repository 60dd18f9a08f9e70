WITH kept AS (
    SELECT * FROM listed_and_stored
    WHERE dataset = 'snapshots' AND site_luid IS NOT NULL AND type_name IN ('datasources', 'tasks', 'subscriptions')
      AND delivered_at >= '2026-10-06 20:00:00' AND delivered_at < '2026-10-07'
    QUALIFY hour IS NULL OR hour = max(hour) OVER (PARTITION BY site_luid, type_name)
)
SELECT DISTINCT site_luid, path, type_name AS entity_type, hour AS folder_hour,
       CASE WHEN unsafe THEN 'unsafe' WHEN is_stored THEN 'present' WHEN content IS NULL THEN 'missing'
            WHEN declared_bytes <> octet_length(content) THEN 'wrong_size'
            WHEN hex(content) NOT LIKE hex('PAR1') || '%' || hex('PAR1') THEN 'corrupt' ELSE 'copied' END AS status
FROM kept
LEFT JOIN snapshot_files USING (path)
