-- The values that jump by more than twenty times their series' median jump.
WITH jumps AS (
    SELECT *, lag(value) OVER (PARTITION BY series_id ORDER BY date) AS previous_value,
           abs(value - previous_value) AS jump
    FROM series_values
    WHERE isfinite(value)
    QUALIFY previous_value NOT NULL
), typical AS (
    SELECT series_id, list(jump ORDER BY jump)[(count(*) + 1) // 2] AS typical_jump
    FROM jumps GROUP BY 1 HAVING count(*) >= 8
)
SELECT series_id, date, value, previous_value, typical_jump
FROM jumps JOIN typical USING (series_id)
WHERE typical_jump > 0 AND jump > 20 * typical_jump
