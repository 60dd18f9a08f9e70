WITH books AS (
    SELECT site, luid, max(name) AS name, max(owner_id) AS owner_id, max(size_bytes) AS size_bytes
    FROM current_workbooks WHERE luid IS NOT NULL GROUP BY ALL
), requests AS (
    SELECT site_luid AS site, as_text(record, 'workbookLuid') AS luid, max(event_time) AS last_request
    FROM records WHERE event_type = 'view_http_request' AND event_time < '2026-10-07' GROUP BY ALL
), owners AS (
    SELECT site, id AS owner_id, min(email) AS owner_email FROM current_users GROUP BY ALL
)
SELECT site, luid, name, owner_id, owner_email, size_bytes, last_request
FROM books
LEFT JOIN requests USING (site, luid)
LEFT JOIN owners USING (site, owner_id)
WHERE last_request IS NULL OR last_request < '2026-09-30'
