-- The delivered points that the store refuses, each with its reason.
SELECT DISTINCT delivery_id, point_no, series_id, fetched_at, date, value,
       CASE WHEN coalesce(series_id, '') = '' THEN 'no_series_id'
            WHEN (regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
                  AND try_cast(date AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_date'
            WHEN NOT isfinite(value) THEN 'bad_value' END AS reason
FROM incoming_points
WHERE reason NOT NULL
