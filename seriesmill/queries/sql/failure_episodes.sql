-- Each stretch in which a series kept failing, with the success that ended it.
WITH outcomes AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
                  PARTITION BY series_id ORDER BY timestamp, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS successes_before
    FROM update_log
    WHERE status IN ('ERROR', 'SUCCESS') AND series_id <> 'SYSTEM'
), episodes AS (
    SELECT series_id, successes_before, min(timestamp) AS started_at,
           count(*) FILTER (status = 'ERROR') AS errors,
           count(*) FILTER (status = 'ERROR' AND action = 'RETRY') AS failed_retries,
           min(timestamp) FILTER (status = 'SUCCESS') AS recovered_at
    FROM outcomes GROUP BY ALL HAVING errors > 0
)
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY successes_before))::INTEGER AS episode_no,
       started_at, errors, failed_retries, recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS seconds_to_recover
FROM episodes
