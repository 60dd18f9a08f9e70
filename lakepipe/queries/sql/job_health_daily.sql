WITH latest AS (
    SELECT coalesce(max(site_luid), '') AS site_luid, max(event_time)::DATE AS job_day,
           coalesce(max(as_text(record, 'jobType')), '') AS job_type, max(state) FILTER (is_last) AS state
    FROM job_events GROUP BY job_luid
), classed AS (
    SELECT *, CASE WHEN mentions(state, 'failed') THEN 'failed' WHEN mentions(state, 'success') THEN 'success'
                   WHEN mentions(state, 'queued|promoted|started') THEN 'pending' ELSE 'unknown' END AS kind
    FROM latest
)
SELECT site_luid, job_day, job_type, count(*) AS jobs, count(*) FILTER (kind = 'failed') AS failed,
       count(*) FILTER (kind = 'success') AS succeeded, count(*) FILTER (kind = 'pending') AS pending,
       count(*) FILTER (kind = 'unknown') AS unknown, failed / nullif(failed + succeeded, 0) AS failure_rate
FROM classed
GROUP BY site_luid, job_day, job_type
