WITH logged AS (
    SELECT path, line_no, event_type AS eventType, event_time AS eventTime,
           as_text(record, 'siteLuid') AS siteLuid, as_text(record, 'actorUserLuid') AS actorUserLuid
    FROM records
), sites AS (
    SELECT id, min(as_text(item, 'name')) AS site_name, min(as_text(item, 'status')) AS site_status
    FROM site_items WHERE id <> '' GROUP BY id
), people AS (
    SELECT id, min(as_text(item, 'userName')) AS user_name FROM user_items WHERE id <> '' GROUP BY id
), seats AS (
    SELECT user_luid, site_luid, min(site_role) AS site_role
    FROM memberships WHERE user_luid <> '' AND site_luid <> '' GROUP BY ALL
)
SELECT logged.*, site_name, site_status, user_name, site_role, user_luid IS NOT NULL AS is_member
FROM logged
LEFT JOIN sites ON sites.id = siteLuid
LEFT JOIN people ON people.id = actorUserLuid
LEFT JOIN seats ON user_luid = actorUserLuid AND site_luid = siteLuid
