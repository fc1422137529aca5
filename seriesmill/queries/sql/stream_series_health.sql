-- Each series' last outcome, its last success and its errors since.
WITH outcomes AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
                  PARTITION BY series_id ORDER BY timestamp DESC, id DESC
              ) AS successes_from_here
    FROM update_log
    WHERE status IN ('ERROR', 'SUCCESS') AND series_id <> 'SYSTEM'
)
SELECT series_id, last(status ORDER BY timestamp, id) AS last_status, max(timestamp) AS last_seen,
       max(timestamp) FILTER (status = 'SUCCESS') AS last_success,
       count(*) FILTER (successes_from_here = 0) AS errors_since
FROM outcomes
GROUP BY series_id
