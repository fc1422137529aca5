-- The series that failed in the last day, with their retries and whether they have recovered.
SELECT series_id,
       count(*) FILTER (status = 'ERROR') AS errors,
       count(*) FILTER (action = 'RETRY') AS retries,
       retries < 3 AS eligible,
       last(status ORDER BY timestamp, id) FILTER (status IN ('ERROR', 'SUCCESS')) = 'SUCCESS' AS recovered
FROM update_log
WHERE timestamp >= TIMESTAMP '2024-01-29 12:00:00' AND series_id <> 'SYSTEM'
GROUP BY series_id
HAVING errors > 0
