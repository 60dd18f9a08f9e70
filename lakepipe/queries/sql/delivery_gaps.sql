WITH requested AS (
    SELECT unnest(['users', 'workbooks', 'projects', 'datasources', 'flows']) AS type_name
), taken AS (
    SELECT * FROM listed JOIN requested USING (type_name)
    WHERE dataset = 'snapshots' AND delivered_at >= '2026-10-06 20:00:00' AND delivered_at < '2026-10-07'
)
SELECT 'stale' AS gap, type_name AS entity_type, site_luid, max(hour) AS newest_hour
FROM taken GROUP BY type_name, site_luid HAVING max(hour) < '2026-10-06 22:00:00'
UNION ALL
SELECT 'missing', type_name, NULL, NULL FROM requested ANTI JOIN taken USING (type_name)
