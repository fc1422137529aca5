-- The store's columns with their numbers of rows and nulls.
WITH filled AS (
    SELECT 'series_metadata' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM series_metadata)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'series_values', * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM series_values)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'update_log', * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM update_log)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
)
SELECT table_name, column_name, ordinal_position::INTEGER AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type,
       row_count, row_count - filled AS null_count
FROM filled JOIN information_schema.columns USING (table_name, column_name)
