WITH RECURSIVE descent AS (
    SELECT site, id, if(parent IS NULL, 'rooted', 'orphan') AS ending, id AS top, 0 AS steps, name AS route
    FROM project_nodes AS node
    WHERE NOT EXISTS (FROM project_nodes AS above WHERE above.site = node.site AND above.id = node.parent)
    UNION ALL
    SELECT child.site, child.id, ending, top, steps + 1, route || '/' || child.name
    FROM descent JOIN project_nodes AS child ON child.site = descent.site AND child.parent = descent.id
)
SELECT site, id, coalesce(ending, 'loop') AS status, if(status = 'rooted', top, NULL) AS root_id,
       if(status = 'rooted', steps, NULL) AS depth, if(status = 'rooted', route, NULL) AS full_path
FROM project_nodes
LEFT JOIN descent USING (site, id)
