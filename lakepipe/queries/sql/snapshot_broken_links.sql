WITH uses AS (
    SELECT site, 'workbooks.project_id' AS link, 'projects' AS entity, project_id AS id FROM current_workbooks
    UNION ALL SELECT site, 'workbooks.owner_id', 'users', owner_id FROM current_workbooks
    UNION ALL SELECT site, 'projects.parent_project_id', 'projects', parent_project_id FROM current_projects
    UNION ALL SELECT site, 'projects.owner_id', 'users', owner_id FROM current_projects
    UNION ALL SELECT site, 'group_users.user_id', 'users', user_id FROM current_group_users
    UNION ALL SELECT site, 'permissions.workbook_id', 'workbooks', workbook_id FROM current_permissions
    UNION ALL SELECT site, 'permissions.project_id', 'projects', project_id FROM current_permissions
    UNION ALL SELECT site, 'permissions.user_id', 'users', user_id FROM current_permissions
), known AS (
    SELECT site, 'users' AS entity, id, true AS is_known FROM current_users
    UNION SELECT site, 'projects', id, true FROM current_projects
    UNION SELECT site, 'workbooks', id, true FROM current_workbooks
)
SELECT site, link, count(*) AS links, count(*) - count(is_known) AS broken,
       min(id) FILTER (is_known IS NULL) AS first_broken_id
FROM uses
LEFT JOIN known USING (site, entity, id)
WHERE id IS NOT NULL
GROUP BY ALL
