-- The log's entries per day, action and status.
SELECT timestamp::DATE AS day, action, status, count(*) AS entries, min(id) AS first_id, max(id) AS last_id
FROM update_log
GROUP BY ALL
