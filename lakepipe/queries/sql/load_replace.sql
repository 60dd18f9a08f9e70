SELECT event_time AS eventTime, as_text(record, 'userId') AS userId, as_text(record, 'siteId') AS siteId,
       as_boolean(record, 'mfaUsed') AS mfaUsed
FROM records
WHERE event_type = 'Login' AND delivered_at >= '2026-10-01'
