SELECT coalesce(as_text(record, 'eventTime'), '') AS eventTime, event_type AS eventType,
       coalesce(as_text(record, 'jobLuid'), '') AS jobLuid, coalesce(state, '') AS eventState,
       coalesce(as_text(record, 'objName'), '') AS objName,
       coalesce(as_integer(record, 'duration')::VARCHAR, '') AS duration,
       coalesce(as_text(record, 'notes'), '') AS notes
FROM job_records
