-- Per series, the least-squares line of each value on the one before, evaluated at the last value.
WITH pairs AS (
    SELECT *, lag(value) OVER (PARTITION BY series_id ORDER BY date) AS earlier
    FROM series_values
    WHERE isfinite(value)
    QUALIFY earlier NOT NULL
)
SELECT series_id, count(*) AS pairs, max(date) AS last_date, regr_slope(value, earlier) AS slope,
       regr_intercept(value, earlier) + slope * last(value ORDER BY date) AS forecast
FROM pairs
GROUP BY series_id
HAVING count(*) >= 8 AND min(earlier) < max(earlier)
