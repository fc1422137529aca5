-- The consecutive dates that lie further apart than their series' frequency allows.
SELECT series_id, lag(date) OVER (PARTITION BY series_id ORDER BY date) AS after_date, date AS before_date,
       (before_date - after_date)::INTEGER AS days,
       CASE WHEN frequency ILIKE '%daily%' THEN 4
            WHEN frequency ILIKE '%biweekly%' THEN 14
            WHEN frequency ILIKE '%weekly%' THEN 7
            WHEN frequency ILIKE '%monthly%' THEN 31
            WHEN frequency ILIKE '%quarterly%' THEN 92 END AS allowed_days
FROM series_values JOIN series_metadata USING (series_id)
QUALIFY days > allowed_days
