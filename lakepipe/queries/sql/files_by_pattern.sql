SELECT pattern_no, path
FROM stored_files
JOIN (VALUES
    (1, '(.*/)?eventType=Login/.*\.json'),
    (2, 'pod=p01/(.*/)?eventType=View/.*\.[^/]*'),
    (3, 'pod=[^/]*/siteLuid=[^/]*/entityType=users/.*\.parquet'),
    (4, '(.*/)?eventType=background_job/[^/]*\.txt'),
    (5, '.*\.parquet'),
    (6, 'reference/tenant_sites/(.*/)?page-[^/]{4}\.json')
) AS patterns (pattern_no, pattern) ON regexp_full_match(cleaned(path), pattern)
