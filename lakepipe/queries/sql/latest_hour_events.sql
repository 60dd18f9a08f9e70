SELECT path, line_no, event_type AS eventType, event_time AS eventTime, as_text(record, 'siteLuid') AS siteLuid,
       iso_text(folder_hour(path)) AS snapshotTimestamp
FROM records
WHERE path IN (
    SELECT path FROM log_files
    QUALIFY file_type(path) IS NULL OR rank() OVER (PARTITION BY file_type(path) ORDER BY date_tuple(path) DESC) = 1
)
