WITH places AS (
    SELECT place AS path, min(size_bytes) AS listed_bytes, true AS is_listed
    FROM (SELECT unnest([path, moved]) AS place, size_bytes FROM listed WHERE path <> '' AND NOT unsafe)
    GROUP BY place
)
SELECT path,
       CASE WHEN starts_with(file_name(path), '.') OR ends_with(file_name(path), '.part') THEN 'leftover'
            WHEN is_listed IS NULL THEN 'unlisted' WHEN size_bytes < listed_bytes THEN 'short'
            WHEN path IN (SELECT type_first(path) FROM stored_files) THEN 'duplicate' END AS finding,
       size_bytes, listed_bytes
FROM stored_files
LEFT JOIN places USING (path)
WHERE finding IS NOT NULL AND NOT starts_with(path, 'reference/')
