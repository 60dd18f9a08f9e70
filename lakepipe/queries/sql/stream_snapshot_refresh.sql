SELECT id, luid, name, parent_project_id, owner_id, site AS siteLuid, folder_hour(path) AS snapshot_hour
FROM current_projects
