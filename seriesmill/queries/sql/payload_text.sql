-- The plain CSV text of every download.
WITH unwrapped AS (
    SELECT DISTINCT fetch_id, series_id,
           coalesce(nullif(
               CASE WHEN NOT contains(payload, '<html') THEN ''
                    WHEN contains(payload, '<pre') THEN regexp_extract(payload, '(?s)<pre[^>]*>(.*?)</pre>', 1)
                    ELSE regexp_extract(payload, '(?s)<body[^>]*>(.*?)</body>', 1) END,
               ''), payload) AS text
    FROM series_payloads
), decoded AS (
    SELECT fetch_id, series_id,
           text.replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&').replace('&quot;', '"')
               .replace('&apos;', '''') AS text
    FROM unwrapped
)
SELECT fetch_id, series_id,
       regexp_replace(regexp_replace(text, '<[^>]+>', '', 'g'), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS csv_text
FROM decoded
