SELECT DISTINCT path, if(unsafe, NULL, moved) AS local_path,
       CASE WHEN local_path IS NULL THEN 'rejected' WHEN is_stored THEN 'present'
            WHEN line_count IS NULL THEN 'failed' ELSE 'copied' END AS status,
       if(status = 'copied', line_count, 0) AS line_count
FROM listed_and_stored
LEFT JOIN log_files USING (path)
WHERE dataset = 'activitylog' AND site_luid IS NULL AND type_name IN ('tenant_login', 'tenant_role_change')
  AND delivered_at >= '2026-09-21' AND delivered_at < '2026-10-07'
