SELECT event_type, count(wait) AS timed, count(*) - count(wait) AS untimed,
       count(*) FILTER (wait <= 3600) AS within_1h, count(*) FILTER (wait <= 24 * 3600) AS within_24h,
       count(*) FILTER (wait <= 48 * 3600) AS within_48h, max(wait) AS max_lag_s
FROM (SELECT event_type, whole_seconds(delivered_at) - whole_seconds(event_time) AS wait FROM records)
GROUP BY event_type
