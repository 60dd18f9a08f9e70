WITH timed AS (
    SELECT *, event_time = max(event_time) OVER (PARTITION BY job_luid) AS is_last
    FROM job_records
    WHERE event_type = 'background_job' AND job_luid IS NOT NULL AND event_time IS NOT NULL
), ended AS (
    SELECT job_luid, coalesce(max(site_luid), '') AS site, max(nullif(as_text(record, 'taskLuid'), '')) AS task,
           max(event_time) AS ended_at, count(*) FILTER (is_last AND mentions(state, 'failed')) > 0 AS failed
    FROM timed
    GROUP BY job_luid
    HAVING bool_or(is_last AND mentions(state, 'failed|succe'))
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site, task ORDER BY ended_at, job_luid) AS place
    FROM ended WHERE task IS NOT NULL
), measured AS (
    SELECT *, place - max(if(failed, 0, place)) OVER (PARTITION BY site, task ORDER BY place) AS in_a_row,
           place > max(if(failed, 0, place)) OVER (PARTITION BY site, task) AS is_current
    FROM numbered
)
SELECT site AS site_luid, task AS task_luid, count(*) AS jobs, count(*) FILTER (failed) AS failures,
       max(in_a_row) AS longest_streak, count(*) FILTER (is_current) AS current_streak,
       min(ended_at) FILTER (is_current) AS failing_since, max(ended_at) FILTER (NOT failed) AS last_success
FROM measured
GROUP BY site, task
HAVING bool_or(failed)
