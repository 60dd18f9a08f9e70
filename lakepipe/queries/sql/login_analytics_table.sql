SELECT as_time(record, 'timestamp') AS login_time, as_text(record, 'userId') AS user_id,
       as_text(record, 'siteId') AS site_id
FROM records
WHERE event_type = 'Login' AND ends_with(file_name(path), '.json')
