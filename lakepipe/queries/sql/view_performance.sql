WITH books AS (
    SELECT coalesce(site_luid, '') AS site_luid, as_text(record, 'workbookLuid') AS workbook_luid, count(*) AS requests,
           count(*) FILTER (as_text(record, 'eventOutcome') = 'failure') AS failures,
           count(DISTINCT nullif(as_text(record, 'actorUserLuid'), '')) AS users,
           count(*) FILTER (duration >= 0) AS timed, list_sort(list(duration) FILTER (duration >= 0)) AS durations
    FROM (SELECT *, as_integer(record, 'duration') AS duration FROM distinct_events)
    WHERE event_type = 'view_http_request' AND workbook_luid <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE (durations), durations[(50 * timed + 99) // 100] AS p50_ms,
       durations[(95 * timed + 99) // 100] AS p95_ms, durations[-1] AS max_ms, list_avg(durations) AS mean_ms
FROM books
