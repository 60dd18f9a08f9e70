WITH spans AS (
    SELECT coalesce(max(site_luid), '') AS site, min(event_time) FILTER (mentions(state, 'started')) AS began,
           max(event_time) FILTER (mentions(state, 'succe|fail|cancel')) AS ended
    FROM job_events GROUP BY job_luid HAVING ended > began
), scoped AS (
    SELECT 'site' AS scope, site, began, ended FROM spans
    UNION ALL
    SELECT 'tenant', '', began, ended FROM spans
), crowded AS (
    SELECT *, (
        SELECT count(*) FROM scoped AS other
        WHERE other.scope = job.scope AND other.site = job.site AND other.began <= job.began AND other.ended > job.began
    ) AS running
    FROM scoped AS job
)
SELECT scope, if(scope = 'site', site, NULL) AS site_luid, count(*) AS jobs, max(running) AS peak,
       first(began ORDER BY running DESC, began) AS peak_at
FROM crowded
GROUP BY scope, site
