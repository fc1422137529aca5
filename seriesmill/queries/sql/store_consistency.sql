-- The series whose rows in the store's three tables don't fit together.
WITH checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(last_checked, '\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):\d{2}:\d{2}(\.\d{1,6})?)?')
                THEN try_cast(last_checked AS TIMESTAMP) END AS checked_at
    FROM series_metadata
)
SELECT series_id, 'no_values' AS issue FROM series_metadata ANTI JOIN series_values USING (series_id)
UNION SELECT series_id, 'no_metadata' FROM series_values ANTI JOIN series_metadata USING (series_id)
UNION SELECT series_id, 'only_nulls' FROM series_values GROUP BY 1 HAVING count(value) = 0
UNION SELECT series_id, 'no_frequency' FROM series_metadata WHERE coalesce(frequency, '') = ''
UNION SELECT series_id, 'bad_last_checked' FROM checked WHERE checked_at IS NULL
UNION SELECT series_id, 'future_last_checked' FROM checked WHERE checked_at > TIMESTAMP '2024-01-30 12:00:00'
UNION SELECT series_id, 'logged_not_stored' FROM update_log ANTI JOIN series_metadata USING (series_id)
      WHERE status = 'SUCCESS' AND series_id <> 'SYSTEM'
