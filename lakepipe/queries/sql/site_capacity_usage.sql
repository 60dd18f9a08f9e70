WITH limits AS (
    SELECT id AS site_luid, seat, max(as_integer(item, seat || 'Capacity')) AS capacity
    FROM (SELECT *, unnest(['creator', 'explorer', 'viewer']) AS seat FROM site_items WHERE id <> '')
    GROUP BY ALL
), seated AS (
    SELECT site_luid, user_luid,
           CASE WHEN bool_or(mentions(site_role, 'creator')) THEN 'creator'
                WHEN bool_or(mentions(site_role, 'explorer')) THEN 'explorer'
                WHEN bool_or(mentions(site_role, 'viewer')) THEN 'viewer' END AS seat
    FROM memberships WHERE user_luid <> '' GROUP BY ALL
)
SELECT site_luid, seat, capacity, count(user_luid) AS used, used > capacity AS over_capacity
FROM limits
LEFT JOIN seated USING (site_luid, seat)
GROUP BY site_luid, seat, capacity
