-- Error messages grouped where they differ only in ids, numbers, case or spacing.
WITH first_lines AS (
    SELECT *, regexp_extract(message, '^[^\r\n]*') AS line FROM update_log WHERE status = 'ERROR' AND message NOT NULL
)
SELECT (CASE WHEN series_id <> '' THEN replace(line, series_id, '<id>') ELSE line END)
           .regexp_replace('[0-9]+', '#', 'g')
           .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           .regexp_replace('[[:space:]]+', ' ', 'g')
           .trim(' ') AS pattern,
       count(*) AS errors, count(DISTINCT message) AS messages, count(DISTINCT series_id) AS series,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM first_lines
GROUP BY 1
