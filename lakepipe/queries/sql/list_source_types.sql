SELECT dataset, type_name, count(DISTINCT path) AS file_count, count(DISTINCT site_luid) AS site_count,
       bool_or(site_luid IS NULL) AS tenant_scope, min(hour) AS first_hour, max(hour) AS last_hour
FROM listed
WHERE type_name IS NOT NULL
GROUP BY ALL
