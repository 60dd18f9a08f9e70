WITH viewed AS (
    SELECT event_time, delivered_at < '2026-09-28' AS is_early
    FROM records
    WHERE event_type = 'View' AND delivered_at IS NOT NULL
), loaded AS (
    SELECT *, max(event_time) FILTER (is_early) OVER () AS mark
    FROM viewed
    QUALIFY is_early OR mark IS NULL OR event_time > mark
)
SELECT destination, 'Extract.views' AS table_name, event_time::DATE AS day, count(*) AS target_rows,
       count(*) FILTER (is_early OR destination = 'main') AS copy_rows,
       CASE copy_rows WHEN 0 THEN 'missing' WHEN target_rows THEN 'equal' ELSE 'different' END AS status
FROM (SELECT *, unnest(['main', 'audit']) AS destination FROM loaded)
GROUP BY destination, day
