-- Every stored series' span, missing values, range and latest figure.
SELECT series_id, count(*) AS observations, count(*) - count(number) AS missing,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT number) AS distinct_values,
       min(number) AS min_value, max(number) AS max_value,
       last(number ORDER BY date) FILTER (number NOT NULL) AS latest_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS number FROM series_values)
GROUP BY series_id
