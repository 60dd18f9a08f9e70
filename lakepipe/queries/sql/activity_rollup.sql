SELECT (3 - grouping(event_day) - grouping(site) - grouping(event_type))::INTEGER AS level, event_day, site, event_type,
       count(*) AS events, count(*) FILTER (outcome = 'failure') AS failures, count(DISTINCT actor) AS users
FROM (
    SELECT event_time::DATE AS event_day, coalesce(site_luid, '') AS site, event_type,
           as_text(record, 'eventOutcome') AS outcome, nullif(as_text(record, 'actorUserLuid'), '') AS actor
    FROM distinct_events
    WHERE event_time IS NOT NULL
)
GROUP BY ROLLUP (event_day, site, event_type)
HAVING count(*) > 0
