WITH cells AS (
    SELECT field_name, json_extract_string(value, '$') AS cell, time_of(trimmed(cell)) AS time
    FROM record_fields
    WHERE ends_with(file_name(path), '.txt') AND field_name <> 'eventType'
), discovered AS (
    SELECT field_name, count(cell) AS texts, count(time) AS times, min(time) AS least, max(time) AS greatest,
           coalesce(bool_and(contains(cell, 'T') AND time IS NOT NULL) FILTER (trimmed(cell) <> ''), false) AS is_time
    FROM cells
    GROUP BY field_name
), total AS (
    SELECT count(*) AS table_rows FROM records WHERE ends_with(file_name(path), '.txt')
)
SELECT field_name AS column_name, (1 + row_number() OVER (ORDER BY field_name))::INTEGER AS column_no,
       if(is_time, 'timestamp', 'string') AS column_type, if(is_time, times, texts) AS filled_rows,
       (SELECT table_rows FROM total) AS table_rows,
       if(is_time, least, NULL) AS min_time, if(is_time, greatest, NULL) AS max_time
FROM discovered
UNION ALL
SELECT 'eventType', 1, 'string', table_rows, table_rows, NULL, NULL FROM total
