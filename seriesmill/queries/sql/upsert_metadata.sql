-- The stored metadata with each delivered series' row replaced by its latest delivery.
WITH winners AS (
    SELECT series_id, title, frequency, units, seasonal_adjustment, last_updated,
           '2024-01-30T12:00:00' AS last_checked, 'PORTAL' AS source, data_source, NULL::VARCHAR AS notes
    FROM incoming_series
    WHERE series_id <> ''
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM series_metadata ANTI JOIN winners USING (series_id)
