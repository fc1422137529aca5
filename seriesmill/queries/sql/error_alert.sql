-- Whether the last day's errors reach the threshold and, if so, the commonest of them.
WITH recent AS (
    SELECT * FROM update_log WHERE timestamp >= TIMESTAMP '2024-01-29 12:00:00'
), totals AS (
    SELECT count(*) AS total_logs,
           count(*) FILTER (status = 'ERROR') AS error_count, count(*) FILTER (status = 'SUCCESS') AS success_count
    FROM recent
), messages AS (
    SELECT list({message: message, count: errors} ORDER BY errors DESC, message)[:5]
    FROM (SELECT message, count(*) AS errors FROM recent WHERE status = 'ERROR' AND message NOT NULL GROUP BY 1)
), series AS (
    SELECT list({series_id: series_id, error_count: errors} ORDER BY errors DESC, series_id)[:5]
    FROM (SELECT series_id, count(*) AS errors FROM recent WHERE status = 'ERROR' AND series_id NOT NULL GROUP BY 1)
)
SELECT error_count >= 100 AS alert, total_logs, error_count, success_count,
       coalesce(error_count / nullif(total_logs, 0), 0) AS error_rate,
       coalesce(CASE WHEN error_count >= 100 THEN (FROM messages) END, []) AS top_messages,
       coalesce(CASE WHEN error_count >= 100 THEN (FROM series) END, []) AS top_series
FROM totals
