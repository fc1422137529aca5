-- The stored observations merged with the latest delivered point of each series and date.
WITH points AS (
    SELECT * REPLACE (try_cast(date AS DATE) AS date)
    FROM incoming_points
    WHERE series_id <> ''
      AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS DATE) >= DATE '0001-01-01'
      AND (value IS NULL OR isfinite(value))
), winners AS (
    SELECT series_id, date, value FROM points
    QUALIFY row_number() OVER (PARTITION BY series_id, date
                               ORDER BY fetched_at DESC, delivery_id DESC, point_no DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT series_id, date, value FROM series_values ANTI JOIN winners USING (series_id, date)
