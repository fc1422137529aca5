-- Each delivery's outcome, its valid and invalid points, and the observations that its series then has.
WITH points AS (
    SELECT * REPLACE (try_cast(date AS DATE) AS date)
    FROM incoming_points
    WHERE series_id <> ''
      AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS DATE) >= DATE '0001-01-01'
      AND (value IS NULL OR isfinite(value))
), stored AS (
    SELECT series_id, date FROM series_values UNION SELECT series_id, date FROM points
)
SELECT delivery_id, series_id,
       CASE WHEN series_id <> '' THEN 'stored' ELSE 'rejected' END AS outcome,
       coalesce(valid, 0) AS points,
       coalesce(delivered, 0) - coalesce(valid, 0) AS bad_points,
       (SELECT count(*) FROM stored WHERE stored.series_id = nullif(deliveries.series_id, '')) AS values_after
FROM (SELECT DISTINCT delivery_id, series_id FROM incoming_series) AS deliveries
LEFT JOIN (SELECT delivery_id, count(DISTINCT point_no) AS valid FROM points GROUP BY 1) USING (delivery_id)
LEFT JOIN (SELECT delivery_id, count(DISTINCT point_no) AS delivered FROM incoming_points GROUP BY 1)
    USING (delivery_id)
