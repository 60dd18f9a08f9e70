WITH pulls AS (
    SELECT entity, pulled, is_newest, count(*) AS page_count, count(*) FILTER (NOT readable) AS bad_pages,
           count(*) FILTER (readable AND coalesce(len(items), 0) = 0) AS empty_pages
    FROM list_pages GROUP BY ALL
)
SELECT entity, pulled, time_of(trimmed(regexp_replace(pulled, 'T([^-]*)-([^-]*)-', 'T\1:\2:'))) AS pull_time,
       pulls.is_newest, page_count, bad_pages, empty_pages, count(id) AS item_count,
       count(DISTINCT nullif(id, '')) AS distinct_ids, count(*) FILTER (id = '') AS items_without_id
FROM pulls
LEFT JOIN list_items USING (entity, pulled)
GROUP BY ALL
