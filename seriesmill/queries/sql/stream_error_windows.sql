-- The rows and errors of every 24-hour window that starts on a full hour.
WITH placed AS (
    SELECT status, date_trunc('hour', timestamp) - to_hours(unnest(range(24))) AS window_start FROM update_log
)
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS total_logs,
       count(*) FILTER (status = 'ERROR') AS error_count, error_count >= 100 AS alert
FROM placed
GROUP BY window_start
