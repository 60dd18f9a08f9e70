WITH failed AS (
    SELECT DISTINCT line, event_time, as_text(record, 'actorUserLuid') AS user_luid,
           nullif(as_text(record, 'ipAddress'), '') AS address
    FROM records
    WHERE event_type = 'Login' AND as_text(record, 'eventOutcome') = 'failure' AND event_time IS NOT NULL
), sized AS (
    SELECT *, (
        SELECT count(*) FROM failed AS other
        WHERE other.user_luid = failed.user_luid
          AND other.event_time > failed.event_time - INTERVAL 10 MINUTE AND other.event_time <= failed.event_time
    ) AS burst
    FROM failed
    WHERE user_luid <> ''
)
SELECT user_luid, min(event_time) FILTER (burst >= 5) AS first_alert, max(burst) AS max_burst,
       count(*) AS failures, count(DISTINCT address) AS addresses
FROM sized
GROUP BY user_luid
HAVING max(burst) >= 5
