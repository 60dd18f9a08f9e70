SELECT as_time(record, time_key) AS event_time, as_text(record, type_key) AS event_type,
       as_text(record, user_key) AS user_id, as_text(record, site_key) AS site_id,
       as_text(record, kind_key) AS resource_type, as_text(record, resource_key) AS resource_id
FROM records
JOIN (VALUES
    ('Login', 'timestamp', 'type', 'userId', 'siteId', NULL, NULL),
    ('Logout', 'timestamp', 'type', 'userId', 'siteId', NULL, NULL),
    ('View', 'eventTime', 'eventType', 'actorId', 'siteId', 'resourceType', 'resourceId'),
    ('Download', 'created_at', 'eventType', 'user_id', 'site_id', 'resourceType', 'resource_id')
) AS inputs (input_type, time_key, type_key, user_key, site_key, kind_key, resource_key)
    ON input_type = records.event_type
WHERE contains(file_name(path), '.')
