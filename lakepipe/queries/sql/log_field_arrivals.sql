SELECT event_type, field_name, min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered,
       count(*) AS record_count
FROM record_fields
GROUP BY ALL
