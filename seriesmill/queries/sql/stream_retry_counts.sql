-- Each series' errors and retries per day, and the state of its retry budget.
SELECT series_id, timestamp::DATE AS day,
       count(*) FILTER (status = 'ERROR') AS errors, count(*) FILTER (action = 'RETRY') AS retries,
       CASE WHEN errors = 0 THEN 'clear' WHEN retries < 3 THEN 'eligible' ELSE 'exhausted' END AS state
FROM update_log
WHERE series_id <> 'SYSTEM'
GROUP BY 1, 2
HAVING errors + retries > 0
