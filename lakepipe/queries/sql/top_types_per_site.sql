SELECT dataset, site_luid, (row_number() OVER (site ORDER BY file_count DESC, type_name))::INTEGER AS place, type_name,
       file_count, count(*) OVER site AS type_total, (sum(file_count) OVER site)::BIGINT AS file_total
FROM (
    SELECT dataset, site_luid, type_name, count(DISTINCT path) AS file_count
    FROM listed WHERE type_name IS NOT NULL GROUP BY ALL
)
WINDOW site AS (PARTITION BY dataset, site_luid)
QUALIFY place <= 5
