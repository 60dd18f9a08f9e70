WITH sightings AS (
    SELECT site_of(path) AS site, folder_hour(path) AS hour, id, min(site_role) AS site_role
    FROM snap_users WHERE id IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT site, hours[-2] AS old_hour, hours[-1] AS new_hour
    FROM (SELECT site, list_sort(list(DISTINCT hour)) AS hours FROM sightings GROUP BY site)
    WHERE len(hours) > 1
), earlier AS (
    SELECT site, id, site_role AS old_role, true AS in_old
    FROM sightings JOIN compared USING (site) WHERE hour = old_hour
), later AS (
    SELECT site, id, site_role AS new_role, true AS in_new
    FROM sightings JOIN compared USING (site) WHERE hour = new_hour
)
SELECT site, id,
       CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'role_changed' END AS change,
       old_role, new_role, old_hour, new_hour
FROM (FROM earlier FULL JOIN later USING (site, id))
JOIN compared USING (site)
WHERE in_old IS NULL OR in_new IS NULL OR old_role IS DISTINCT FROM new_role
