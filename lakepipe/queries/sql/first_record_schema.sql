WITH openers AS (
    SELECT path, min(line_no) AS line_no FROM activity_lines
    WHERE ends_with(file_name(path), '.txt') AND trimmed(line) <> '' GROUP BY path
), samples AS (
    SELECT path, line_no, true AS is_sample FROM openers JOIN records USING (path, line_no)
    QUALIFY path = min(path) OVER (PARTITION BY event_type)
), cells AS (
    SELECT field_name, is_sample, trimmed(json_extract_string(value, '$')) AS cell
    FROM record_fields LEFT JOIN samples USING (path, line_no)
    WHERE ends_with(file_name(path), '.txt') AND field_name <> 'eventType'
)
SELECT field_name, count(*) AS record_count, count(is_sample) AS sample_count,
       CASE WHEN bool_and(contains(cell, 'T') AND time_of(cell) IS NOT NULL) FILTER (is_sample AND cell <> '')
            THEN 'timestamp' WHEN count(is_sample) > 0 THEN 'string' END AS sampled_type
FROM cells
GROUP BY field_name
