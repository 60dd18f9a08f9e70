WITH chosen AS (
    SELECT * FROM listed_and_stored
    WHERE dataset = 'activitylog' AND delivered_at >= '2026-10-05' AND delivered_at < '2026-10-07'
    UNION ALL
    SELECT * FROM listed_and_stored
    WHERE dataset = 'snapshots' AND site_luid IS NOT NULL
      AND delivered_at >= '2026-10-06 20:00:00' AND delivered_at < '2026-10-07'
    QUALIFY hour IS NULL OR hour = max(hour) OVER (PARTITION BY site_luid, type_name)
), files AS (
    SELECT dataset, site_luid, type_name, path, unsafe, is_stored, max(size_bytes) AS size_bytes
    FROM chosen WHERE path <> '' GROUP BY ALL
)
SELECT dataset, site_luid, type_name, count(*) FILTER (NOT unsafe AND NOT is_stored) AS files_to_fetch,
       coalesce(sum(size_bytes) FILTER (NOT unsafe AND NOT is_stored), 0)::BIGINT AS bytes_to_fetch,
       count(*) FILTER (NOT unsafe AND is_stored) AS files_present, count(*) FILTER (unsafe) AS files_unsafe
FROM files
GROUP BY ALL
