WITH fetches AS (
    SELECT 'page' AS kind, fetch_id, series_id, fetched_at, html AS text FROM series_pages
    UNION
    SELECT 'payload', fetch_id, series_id, fetched_at, payload FROM series_payloads
)
SELECT kind, fetch_id, series_id, fetched_at, fetched_at::DATE AS day,
       lead(fetched_at) OVER (PARTITION BY kind, series_id ORDER BY fetched_at, fetch_id) AS superseded_at,
       strlen(text) AS bytes, sha256(text) AS checksum
FROM fetches
