-- Every page fetch with its state, and whether it is the newest of its page.
WITH fetches AS (
    SELECT DISTINCT 'category' AS kind, fetch_id, url AS target, fetched_at, html FROM category_pages
    UNION ALL
    SELECT DISTINCT 'series', fetch_id, series_id, fetched_at, html FROM series_pages
)
SELECT kind, fetch_id, target,
       CASE WHEN html IS NULL THEN 'failed'
            WHEN contains(html, 'Access Denied')
              OR contains(html, 'You don''t have permission to access') THEN 'blocked'
            ELSE 'usable' END AS state,
       row_number() OVER (PARTITION BY kind, target ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_newest
FROM fetches
