WITH in_list AS (
    SELECT site_luid, user_luid, min(site_role) AS list_role, true AS is_listed FROM memberships
    WHERE user_luid <> '' AND site_luid <> '' GROUP BY site_luid, user_luid
), in_snapshot AS (
    SELECT site AS site_luid, luid AS user_luid, min(site_role) AS snapshot_role, true AS is_held FROM current_users
    WHERE luid <> '' AND site <> '' GROUP BY site, luid
), snapshot_hours AS (
    SELECT DISTINCT site AS site_luid, folder_hour(path) AS snapshot_hour FROM current_users
)
SELECT site_luid, user_luid,
       CASE WHEN is_held IS NULL THEN 'list_only' WHEN is_listed IS NULL THEN 'snapshot_only' ELSE 'role_differs' END
           AS finding,
       list_role, snapshot_role, snapshot_hour
FROM in_list FULL JOIN in_snapshot USING (site_luid, user_luid) JOIN snapshot_hours USING (site_luid)
WHERE is_held IS NULL OR is_listed IS NULL OR list_role IS DISTINCT FROM snapshot_role
