WITH milestones AS (
    SELECT job_luid, min(event_time) AS created_at,
           coalesce(max(event_time) FILTER (mentions(state, 'queued')), min(event_time)) AS queued_at,
           min(event_time) FILTER (mentions(state, 'started')) AS started_at,
           max(event_time) FILTER (mentions(state, 'succe|fail|cancel')) AS completed_at,
           max(state) FILTER (is_last) AS last_state,
           max(as_text(record, 'notes')) FILTER (is_last AND mentions(state, 'failed')) AS error_message,
           (SELECT max(event_time) FROM job_records) AS horizon
    FROM job_events
    GROUP BY job_luid
)
SELECT * EXCLUDE (horizon),
       whole_seconds(coalesce(started_at, horizon)) - whole_seconds(queued_at) AS queued_s,
       coalesce(whole_seconds(coalesce(completed_at, horizon)) - whole_seconds(started_at), 0) AS execution_s,
       whole_seconds(coalesce(completed_at, horizon)) - whole_seconds(created_at) AS total_s
FROM milestones
