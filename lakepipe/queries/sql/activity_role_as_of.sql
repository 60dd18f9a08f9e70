WITH sightings AS (
    SELECT site_of(path) AS site, folder_hour(path) AS hour, luid, min(site_role) AS site_role
    FROM snap_users GROUP BY ALL
), downloads AS (
    SELECT path, line_no, site_luid, event_time AS eventTime, as_text(record, 'actorUserLuid') AS actorUserLuid,
           (SELECT max(hour) FROM sightings WHERE site = site_luid AND hour <= event_time) AS snapshot_hour
    FROM records
    WHERE event_type = 'Download'
)
SELECT downloads.*, luid IS NOT NULL AS in_snapshot, site_role
FROM downloads
LEFT JOIN sightings ON site = site_luid AND hour = snapshot_hour AND luid = nullif(actorUserLuid, '')
