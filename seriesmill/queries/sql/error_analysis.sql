-- The log of the last day and the last week in figures, with the commonest errors and the series hit most.
WITH windows(days) AS (VALUES (1), (7)), covered AS (
    SELECT * FROM windows LEFT JOIN update_log ON timestamp >= TIMESTAMP '2024-01-30 12:00:00' - to_days(days)
), totals AS (
    SELECT days, count(id) AS total_logs,
           count(*) FILTER (status = 'ERROR') AS error_count, count(*) FILTER (status = 'SUCCESS') AS success_count
    FROM covered GROUP BY days
), messages AS (
    SELECT days, list({message: message, count: errors} ORDER BY errors DESC, message)[:10] AS top
    FROM (SELECT days, message, count(*) AS errors FROM covered
          WHERE status = 'ERROR' AND message NOT NULL GROUP BY ALL)
    GROUP BY days
), series AS (
    SELECT days, list({series_id: series_id, error_count: errors} ORDER BY errors DESC, series_id)[:10] AS top
    FROM (SELECT days, series_id, count(*) AS errors FROM covered
          WHERE status = 'ERROR' AND series_id NOT NULL GROUP BY ALL)
    GROUP BY days
)
SELECT totals.*, coalesce(error_count / nullif(total_logs, 0), 0) AS error_rate,
       coalesce(messages.top, []) AS most_common_errors, coalesce(series.top, []) AS affected_series
FROM totals LEFT JOIN messages USING (days) LEFT JOIN series USING (days)
