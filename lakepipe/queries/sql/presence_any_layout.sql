SELECT DISTINCT path,
       CASE WHEN NOT is_stored THEN 'missing' WHEN moved_bytes IS NULL THEN 'as_listed'
            WHEN same_bytes IS NULL THEN 'type_first' ELSE 'both' END AS stored_as,
       coalesce(same_bytes, 0) + coalesce(moved_bytes, 0) AS stored_bytes
FROM listed_and_stored
WHERE path <> '' AND NOT unsafe
