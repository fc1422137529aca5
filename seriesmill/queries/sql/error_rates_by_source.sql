-- The error rate by publishing body and class of frequency.
SELECT coalesce(nullif(data_source, ''), 'unknown') AS data_source,
       CASE WHEN frequency ILIKE '%daily%' THEN 'daily'
            WHEN frequency ILIKE '%biweekly%' THEN 'biweekly'
            WHEN frequency ILIKE '%weekly%' THEN 'weekly'
            WHEN frequency ILIKE '%monthly%' THEN 'monthly'
            WHEN frequency ILIKE '%quarterly%' THEN 'quarterly' ELSE 'other' END AS frequency_class,
       count(*) AS total_logs, count(*) FILTER (status = 'ERROR') AS error_count,
       count(DISTINCT series_id) AS series, count(DISTINCT series_id) FILTER (status = 'ERROR') AS failing_series,
       error_count / total_logs AS error_rate
FROM update_log LEFT JOIN series_metadata USING (series_id)
WHERE series_id <> 'SYSTEM'
GROUP BY 1, 2
