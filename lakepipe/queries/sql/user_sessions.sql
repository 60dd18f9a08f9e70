WITH actions AS (
    SELECT site_luid, as_text(record, 'actorUserLuid') AS user_luid, event_type, event_time
    FROM distinct_events
    WHERE event_type IN ('Login', 'Logout', 'View', 'Download', 'view_http_request')
      AND site_luid IS NOT NULL AND user_luid <> '' AND event_time IS NOT NULL
), paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY site_luid, user_luid ORDER BY event_time) AS pause
    FROM actions
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY site_luid, user_luid ORDER BY event_time) AS session_no
    FROM paused
)
SELECT site_luid, user_luid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'View') AS views, count(*) FILTER (event_type = 'Download') AS downloads
FROM numbered
GROUP BY site_luid, user_luid, session_no
