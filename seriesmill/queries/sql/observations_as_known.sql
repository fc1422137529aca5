-- The delivered observations as they were known a week before the present.
WITH points AS (
    SELECT * REPLACE (try_cast(date AS DATE) AS date)
    FROM incoming_points
    WHERE series_id <> ''
      AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS DATE) >= DATE '0001-01-01'
      AND (value IS NULL OR isfinite(value))
)
SELECT series_id, date, value
FROM points
WHERE fetched_at <= TIMESTAMP '2024-01-23 12:00:00'
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, delivery_id DESC, point_no DESC) = 1
