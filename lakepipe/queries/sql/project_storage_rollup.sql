WITH RECURSIVE below AS (
    SELECT site, id AS top, id FROM project_nodes
    UNION
    SELECT below.site, top, child.id
    FROM below JOIN project_nodes AS child ON child.site = below.site AND child.parent = below.id
), books AS (
    SELECT site, max(project_id) AS project_id, max(size_bytes) AS size_bytes
    FROM current_workbooks WHERE id IS NOT NULL GROUP BY site, id
)
SELECT below.site, top AS id, count(DISTINCT below.id) AS subtree_projects,
       count(*) FILTER (project_id = top) AS own_workbooks, count(project_id) AS total_workbooks,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM below
LEFT JOIN books ON books.site = below.site AND project_id = below.id
GROUP BY below.site, top
