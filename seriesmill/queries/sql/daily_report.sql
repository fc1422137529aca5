-- The daily report on a sound store, one row per line of each section.
WITH last_day AS (
    SELECT * FROM update_log WHERE timestamp >= TIMESTAMP '2024-01-29 12:00:00'
), last_week AS (
    SELECT * FROM update_log WHERE timestamp >= TIMESTAMP '2024-01-23 12:00:00'
), summary(rank, item, value) AS (
    SELECT 1, 'series_count', count(*)::DOUBLE FROM series_metadata
    UNION ALL SELECT 2, 'values_count', count(*) FROM series_values
    UNION ALL SELECT 3, 'updated_series', count(DISTINCT series_id) FROM last_day
              WHERE status = 'SUCCESS' AND series_id <> 'SYSTEM'
    UNION ALL SELECT 4, 'success_1d', count(*) FROM last_day WHERE status = 'SUCCESS'
    UNION ALL SELECT 5, 'errors_1d', count(*) FROM last_day WHERE status = 'ERROR'
    UNION ALL SELECT 6, 'rate_1d', count(*) FILTER (status = 'ERROR') / greatest(count(*), 1) FROM last_day
    UNION ALL SELECT 7, 'success_7d', count(*) FROM last_week WHERE status = 'SUCCESS'
    UNION ALL SELECT 8, 'errors_7d', count(*) FROM last_week WHERE status = 'ERROR'
    UNION ALL SELECT 9, 'rate_7d', count(*) FILTER (status = 'ERROR') / greatest(count(*), 1) FROM last_week
), counted(section, text, value) AS (
    SELECT 'top_errors', message, count(*) FROM last_day WHERE status = 'ERROR' AND message NOT NULL GROUP BY 2
    UNION ALL SELECT 'top_failing', series_id, count(*) FROM last_day
              WHERE status = 'ERROR' AND series_id NOT NULL GROUP BY 2
    UNION ALL SELECT 'top_updated', series_id, count(*) FROM update_log
              WHERE status = 'SUCCESS' AND series_id <> 'SYSTEM' GROUP BY 2
    UNION ALL SELECT 'frequencies', frequency, count(*) FROM series_metadata GROUP BY 2
)
SELECT 'summary' AS section, rank, item, value,
       CASE WHEN item <> 'rate_1d' THEN NULL
            WHEN value < 0.05 THEN 'success' WHEN value < 0.2 THEN 'warning' ELSE 'error' END AS level
FROM summary
UNION ALL
SELECT section, (row_number() OVER (PARTITION BY section ORDER BY value DESC, text NULLS LAST))::INTEGER AS rank,
       CASE WHEN section = 'frequencies' THEN coalesce(nullif(text, ''), 'unknown') ELSE text END, value, NULL
FROM counted
QUALIFY section = 'frequencies' OR rank <= 10
