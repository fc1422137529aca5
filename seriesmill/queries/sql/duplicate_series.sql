-- The series whose dates and values equal those of another.
WITH contents AS (
    SELECT series_id, string_agg(date || ' ' || coalesce(value::VARCHAR, 'null'), ',' ORDER BY date) AS content
    FROM (SELECT * REPLACE (CASE WHEN value = 0 THEN 0 ELSE value END AS value) FROM series_values)
    GROUP BY 1
    HAVING count(value) > 0
)
SELECT series_id, min(series_id) OVER copies AS group_id, count(*) OVER copies AS group_size
FROM contents
WINDOW copies AS (PARTITION BY content)
QUALIFY group_size > 1
