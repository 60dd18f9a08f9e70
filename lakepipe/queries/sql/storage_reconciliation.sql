SELECT dataset, site_luid, count(DISTINCT usable) AS expected, count(DISTINCT usable) FILTER (is_stored) AS present,
       expected - present AS missing, min(usable) FILTER (NOT is_stored) AS first_missing,
       count(*) - count(usable) AS skipped_rows, if(missing > 0, 'degraded', 'success') AS status
FROM (SELECT *, if(path <> '' AND NOT unsafe, path, NULL) AS usable FROM listed_and_stored)
GROUP BY dataset, site_luid
