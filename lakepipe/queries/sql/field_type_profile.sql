WITH counted AS (
    SELECT event_type, field_name,
           CASE coalesce(json_type(value), 'NULL')
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           count(*) AS record_count
    FROM record_fields
    GROUP BY ALL
)
SELECT *, count(DISTINCT nullif(json_type, 'null')) OVER (PARTITION BY field_name) > 1 AS conflict FROM counted
