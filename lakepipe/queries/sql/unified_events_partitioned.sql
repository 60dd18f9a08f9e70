SELECT as_text(record, 'uuid') AS event_id, as_time(record, 'timestamp') AS event_timestamp, event_type,
       as_text(record, 'userId') AS user_identifier, as_text(record, 'type') AS status
FROM records
WHERE event_type = 'Login' AND contains(file_name(path), '.') AND delivered_at < '2026-10-01'
UNION ALL
SELECT as_text(record, 'id'), event_time, event_type, as_text(record, 'actorId'), as_text(record, 'eventType')
FROM records
WHERE event_type = 'View' AND contains(file_name(path), '.')
