SELECT DISTINCT site_luid, path,
       CASE WHEN unsafe THEN 'unsafe' WHEN is_stored THEN 'present'
            WHEN line_count IS NULL THEN 'failed' ELSE 'copied' END AS status,
       if(status = 'copied', line_count, 0) AS line_count
FROM listed_and_stored
LEFT JOIN log_files USING (path)
WHERE dataset = 'activitylog' AND delivered_at >= '2026-10-05' AND delivered_at < '2026-10-07' AND path <> ''
  AND site_luid IN (SELECT as_text(item, 'siteUUID') FROM site_items WHERE is_active)
