-- Per day, what the runs' summaries report beside the updates really logged.
WITH marked AS (
    SELECT *, series_id = 'SYSTEM' AND action = 'DAILY_UPDATE' AS is_run,
           CASE WHEN is_run AND status = 'SUCCESS'
                 AND regexp_full_match(message, 'updated=\d{1,9} skipped=\d{1,9} failed=\d{1,9}')
                THEN regexp_extract_all(message, '\d+')::BIGINT[] END AS reported
    FROM update_log
)
SELECT timestamp::DATE AS day,
       count(*) FILTER (is_run AND status = 'SUCCESS') AS runs,
       count(*) FILTER (is_run AND status = 'ERROR') AS failed_runs,
       runs - count(reported) AS unreadable,
       coalesce(sum(reported[1]), 0)::BIGINT AS reported_updated,
       coalesce(sum(reported[2]), 0)::BIGINT AS reported_skipped,
       coalesce(sum(reported[3]), 0)::BIGINT AS reported_failed,
       count(*) FILTER (action = 'UPDATE' AND status = 'SUCCESS')
           - count(*) FILTER (action = 'RETRY' AND status = 'SUCCESS') AS logged_updated,
       reported_updated = logged_updated AS agrees
FROM marked
GROUP BY 1
