-- The delivered observations beyond each series' latest stored date.
WITH points AS (
    SELECT * REPLACE (try_cast(date AS DATE) AS date)
    FROM incoming_points
    WHERE series_id <> ''
      AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS DATE) >= DATE '0001-01-01'
      AND (value IS NULL OR isfinite(value))
)
SELECT series_id, date, value
FROM points
LEFT JOIN (SELECT series_id, max(date) AS stored_until FROM series_values GROUP BY 1) USING (series_id)
WHERE stored_until IS NULL OR date > stored_until
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, delivery_id DESC, point_no DESC) = 1
