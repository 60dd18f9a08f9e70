WITH daily AS (
    SELECT delivered_at::DATE AS delivery_day, event_type, event_time FROM records
), marked AS (
    SELECT *, (SELECT max(event_time) FROM daily AS earlier WHERE earlier.delivery_day < daily.delivery_day) AS mark
    FROM daily
)
SELECT delivery_day, event_type, mark, count(*) AS record_count,
       count(*) FILTER (mark IS NULL OR event_time > mark) AS kept,
       count(*) FILTER (event_time <= mark) AS dropped_late,
       count(*) FILTER (mark IS NOT NULL AND event_time IS NULL) AS dropped_untimed,
       min(event_time) FILTER (event_time <= mark) AS oldest_late
FROM marked
GROUP BY ALL
