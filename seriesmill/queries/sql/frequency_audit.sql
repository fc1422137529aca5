-- Each series' stored frequency beside the median spacing of its dates.
WITH steps AS (
    SELECT series_id, date - lag(date) OVER (PARTITION BY series_id ORDER BY date) AS step FROM series_values
), medians AS (
    SELECT series_id, list(step ORDER BY step)[(count(*) + 1) // 2]::INTEGER AS step_days
    FROM steps WHERE step NOT NULL GROUP BY 1 HAVING count(*) >= 2
)
SELECT series_id, step_days,
       CASE WHEN step_days <= 3 THEN 'daily' WHEN step_days = 7 THEN 'weekly' WHEN step_days = 14 THEN 'biweekly'
            WHEN step_days BETWEEN 28 AND 31 THEN 'monthly' WHEN step_days BETWEEN 89 AND 92 THEN 'quarterly'
            WHEN step_days BETWEEN 181 AND 184 THEN 'semiannual' WHEN step_days IN (365, 366) THEN 'annual'
            ELSE 'other' END AS observed,
       CASE WHEN frequency ILIKE '%daily%' THEN 'daily'
            WHEN frequency ILIKE '%biweekly%' THEN 'biweekly'
            WHEN frequency ILIKE '%weekly%' THEN 'weekly'
            WHEN frequency ILIKE '%monthly%' THEN 'monthly'
            WHEN frequency ILIKE '%quarterly%' THEN 'quarterly'
            WHEN frequency ILIKE '%semiannual%' THEN 'semiannual'
            WHEN frequency ILIKE '%annual%' THEN 'annual' ELSE 'other' END AS declared,
       observed = declared AS agrees
FROM medians JOIN series_metadata USING (series_id)
