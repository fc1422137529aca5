-- How often the first, second, third and later retries of a day succeed.
WITH attempts AS (
    SELECT *, least(row_number() OVER (PARTITION BY series_id, timestamp::DATE ORDER BY timestamp, id), 4) AS attempt
    FROM update_log
    WHERE action = 'RETRY' AND series_id <> 'SYSTEM'
)
SELECT attempt::INTEGER AS attempt, count(*) AS retries, count(*) FILTER (status = 'SUCCESS') AS successes,
       count(DISTINCT series_id) AS series, successes / retries AS success_rate
FROM attempts
GROUP BY 1
