-- The frequently published series without a new figure for about three periods.
SELECT series_id, latest_date, (DATE '2024-01-30' - latest_date)::INTEGER AS age_days,
       CASE WHEN frequency ILIKE '%daily%' THEN 7
            WHEN frequency ILIKE '%biweekly%' THEN 42
            WHEN frequency ILIKE '%weekly%' THEN 21
            WHEN frequency ILIKE '%monthly%' THEN 93
            WHEN frequency ILIKE '%quarterly%' THEN 276 END AS allowed_days
FROM series_metadata
LEFT JOIN (SELECT series_id, max(date) AS latest_date FROM series_values WHERE value NOT NULL GROUP BY 1)
    USING (series_id)
WHERE allowed_days NOT NULL AND (age_days IS NULL OR age_days > allowed_days)
