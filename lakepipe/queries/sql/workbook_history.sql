WITH sightings AS (
    SELECT *, dense_rank() OVER (PARTITION BY site ORDER BY hour) AS snapshot_no
    FROM (SELECT *, site_of(path) AS site, folder_hour(path) AS hour FROM snap_workbooks)
    WHERE id IS NOT NULL AND hour IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site, id, hour ORDER BY updated_at DESC, revision DESC, name DESC, project_id DESC, owner_id DESC
    ) = 1
), islands AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY site, id, name, project_id, owner_id, revision ORDER BY hour
    ) AS island
    FROM sightings
), versions AS (
    SELECT site, id, name, project_id, owner_id, revision, island,
           min(hour) AS effective_from, max(snapshot_no) + 1 AS snapshot_no
    FROM islands GROUP BY ALL
)
SELECT site, id, effective_from, hour AS effective_to, hour IS NULL AS is_current, name, project_id, owner_id, revision
FROM versions
LEFT JOIN (SELECT DISTINCT site, snapshot_no, hour FROM sightings) USING (site, snapshot_no)
