SELECT path, count(*) AS line_count, count(records.line) AS record_count,
       count(*) FILTER (trimmed(raw.line) = '') AS blank_count, line_count - record_count - blank_count AS bad_count,
       min(line_no) FILTER (records.line IS NULL AND trimmed(raw.line) <> '') AS first_bad_line,
       record_count - count(event_time) AS untimed_count, record_count - count(DISTINCT records.line) AS repeat_count
FROM activity_lines AS raw
LEFT JOIN records USING (path, line_no)
GROUP BY path
