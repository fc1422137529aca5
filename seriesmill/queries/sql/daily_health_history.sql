-- The report's key figures for every day of the log.
WITH daily AS (
    SELECT timestamp::DATE AS day, count(*) AS total_logs,
           count(*) FILTER (status = 'ERROR') AS error_count, count(*) FILTER (status = 'SUCCESS') AS success_count,
           count(DISTINCT series_id) FILTER (status = 'SUCCESS' AND series_id <> 'SYSTEM') AS updated_series
    FROM update_log GROUP BY 1
)
SELECT day, total_logs, error_count, success_count, error_count / total_logs AS error_rate,
       sum(error_count) OVER week / sum(total_logs) OVER week AS error_rate_7d, updated_series,
       CASE WHEN error_rate < 0.05 THEN 'success' WHEN error_rate < 0.2 THEN 'warning' ELSE 'error' END AS level,
       error_count >= 100 AS alert
FROM daily
WINDOW week AS (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
