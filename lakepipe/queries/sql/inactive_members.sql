WITH licensed AS (
    SELECT user_luid, site_luid, min(site_role) AS site_role FROM memberships
    WHERE user_luid <> '' AND site_luid <> '' AND site_role <> 'Unlicensed' GROUP BY ALL
), activity AS (
    SELECT as_text(record, 'actorUserLuid') AS user_luid, site_luid, max(event_time) AS last_activity
    FROM records WHERE event_time < '2026-10-07' GROUP BY ALL
)
SELECT * FROM licensed LEFT JOIN activity USING (user_luid, site_luid)
WHERE last_activity IS NULL OR last_activity < '2026-09-23'
