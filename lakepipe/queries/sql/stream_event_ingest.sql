SELECT path, line_no, event_type AS eventType, event_time AS eventTime,
       as_time(record, 'eventProcessedTime') AS eventProcessedTime, as_text(record, 'siteLuid') AS siteLuid,
       as_text(record, 'actorUserLuid') AS actorUserLuid, as_text(record, 'eventOutcome') AS eventOutcome,
       folder_hour(path) AS folder_hour
FROM records
