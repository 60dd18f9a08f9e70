SELECT path, line_no, delivered_at, event_time AS eventTime, as_text(record, 'jobLuid') AS jobLuid, state AS eventState,
       CASE WHEN delivered_at < '2026-09-26' THEN 1 WHEN delivered_at < '2026-10-01' THEN 2 ELSE 3 END AS loaded_by_run
FROM job_records
