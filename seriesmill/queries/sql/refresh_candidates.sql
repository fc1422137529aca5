-- The frequently published series that haven't been checked for seven days.
WITH checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(last_checked, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):\d{2}:\d{2}(\.\d{1,6})?)?')
                THEN try_cast(last_checked AS TIMESTAMP) END AS checked_at
    FROM series_metadata
)
SELECT series_id, frequency, last_checked,
       ((epoch_us(TIMESTAMP '2024-01-30 12:00:00') - epoch_us(checked_at)) // 86400000000)::INTEGER AS days_since_check
FROM checked
WHERE regexp_matches(frequency, '(?i)daily|weekly|monthly|quarterly')
  AND (checked_at IS NULL OR checked_at < TIMESTAMP '2024-01-23 12:00:00')
