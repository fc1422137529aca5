-- The frequently published series by calendar quarter.
WITH quarters AS (
    SELECT series_id, date_trunc('quarter', date)::DATE AS quarter_start, count(*) AS observations,
           favg(value) AS mean_value, last(value ORDER BY date) AS end_value
    FROM series_values JOIN series_metadata USING (series_id)
    WHERE isfinite(value) AND regexp_matches(frequency, '(?i)daily|weekly|monthly|quarterly')
    GROUP BY 1, 2
)
SELECT this.*, this.end_value / nullif(earlier.end_value, 0) AS year_ratio
FROM quarters AS this
LEFT JOIN quarters AS earlier
       ON earlier.series_id = this.series_id AND earlier.quarter_start = this.quarter_start - INTERVAL 1 YEAR
