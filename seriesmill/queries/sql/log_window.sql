-- The last day's log entries, ranked from the newest.
SELECT row_number() OVER (ORDER BY timestamp DESC, id DESC) AS rank, id, timestamp, series_id, action, status, message
FROM update_log
WHERE timestamp >= TIMESTAMP '2024-01-29 12:00:00'
