SELECT job_luid, min(event_time) AS first_seen, max(event_time) AS last_seen, max(state) FILTER (is_last) AS last_state,
       coalesce(mentions(last_state, 'succe|fail|cancel'), false) AS is_finished
FROM job_events
GROUP BY job_luid
