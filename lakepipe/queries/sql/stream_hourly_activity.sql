SELECT date_trunc('hour', event_time) AS hour_start, coalesce(site_luid, '') AS site_luid, event_type,
       count(*) AS events, count(*) FILTER (as_text(record, 'eventOutcome') = 'failure') AS failures,
       max(event_time) AS last_event
FROM distinct_events
WHERE event_time IS NOT NULL
GROUP BY ALL
