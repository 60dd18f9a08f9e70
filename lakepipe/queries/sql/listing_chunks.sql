WITH chunks AS (
    SELECT chunk_no, TIMESTAMP '2026-09-21' + (chunk_no - 1) * INTERVAL 168 HOUR AS chunk_start,
           least(chunk_start + INTERVAL 168 HOUR, TIMESTAMP '2026-10-07') AS chunk_end
    FROM (VALUES (1), (2), (3)) AS numbers (chunk_no)
), placed AS (
    SELECT chunks.*, path, delivered_at, chunk_no = min(chunk_no) OVER (PARTITION BY path) AS is_new
    FROM chunks LEFT JOIN listed ON delivered_at >= chunk_start AND delivered_at < chunk_end
)
SELECT chunk_no, chunk_start, chunk_end, epoch(chunk_end - chunk_start) / 3600 AS span_hours,
       count(delivered_at) AS listed_rows, count(DISTINCT path) FILTER (is_new AND path <> '') AS new_files
FROM placed
GROUP BY ALL
