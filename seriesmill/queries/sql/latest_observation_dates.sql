-- The latest stored date and its value for every known series.
WITH known AS (
    SELECT series_id FROM series_metadata
    UNION SELECT series_id FROM series_values
    UNION SELECT series_id FROM series_catalogue
), latest AS (
    SELECT * FROM series_values QUALIFY date = max(date) OVER (PARTITION BY series_id)
)
SELECT series_id, date AS latest_date, value AS latest_value
FROM known LEFT JOIN latest USING (series_id)
WHERE series_id <> ''
