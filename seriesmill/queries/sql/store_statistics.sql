-- The store's size, its last success and its series by frequency.
SELECT (SELECT count(*) FROM series_metadata) AS series_count,
       (SELECT count(*) FROM series_values) AS values_count,
       (SELECT date_trunc('second', max(timestamp)) FROM update_log WHERE status = 'SUCCESS') AS last_update,
       coalesce(list({frequency: frequency, label: coalesce(nullif(frequency, ''), 'unknown'), count: series}
                     ORDER BY series DESC, frequency NULLS LAST), []) AS frequency_distribution
FROM (SELECT frequency, count(*) AS series FROM series_metadata GROUP BY 1)
