-- Every version of each delivered observation, with the time in which it was the known one.
WITH points AS (
    SELECT * REPLACE (try_cast(date AS DATE) AS date)
    FROM incoming_points
    WHERE series_id <> ''
      AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS DATE) >= DATE '0001-01-01'
      AND (value IS NULL OR isfinite(value))
), delivered AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (PARTITION BY series_id, date, delivery_id ORDER BY point_no DESC) = 1
), versions AS (
    SELECT * FROM delivered
    WINDOW history AS (PARTITION BY series_id, date ORDER BY fetched_at, delivery_id)
    QUALIFY row_number() OVER history = 1 OR value IS DISTINCT FROM lag(value) OVER history
)
SELECT series_id, date, (row_number() OVER history)::INTEGER AS version_no, value,
       fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY series_id, date ORDER BY fetched_at, delivery_id)
