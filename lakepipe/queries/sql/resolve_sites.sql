WITH named AS (
    SELECT trimmed(as_text(item, 'contentUrl')) AS site_uri, trimmed(as_text(item, 'siteUUID')) AS site_luid,
           bool_and(is_active) AS is_active
    FROM site_items
    WHERE as_text(item, 'contentUrl') <> '' AND as_text(item, 'siteUUID') <> ''
    GROUP BY ALL
), asked AS (
    SELECT unnest(['central', 'team-1', 'team-3', 'team-10', 'team-11', 'Team-2', 'nowhere']) AS site_uri,
           true AS is_asked
)
SELECT site_uri, site_luid, is_asked IS NOT NULL AS requested,
       CASE WHEN site_luid IS NULL THEN 'unknown' WHEN NOT is_active THEN 'inactive'
            WHEN NOT regexp_full_match(lower(site_luid), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'bad_id'
            ELSE 'ok' END AS status
FROM named
FULL JOIN asked USING (site_uri)
