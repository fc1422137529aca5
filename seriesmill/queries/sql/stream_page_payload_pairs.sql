-- Each usable series page with the first download within five minutes after it.
SELECT page.fetch_id AS page_fetch_id, page.series_id, page.fetched_at AS page_at,
       download.fetch_id AS payload_fetch_id, download.fetched_at AS payload_at
FROM series_pages AS page
LEFT JOIN series_payloads AS download
       ON download.series_id = page.series_id
      AND download.fetched_at BETWEEN page.fetched_at AND page.fetched_at + INTERVAL 5 MINUTES
WHERE NOT contains(html, 'Access Denied') AND NOT contains(html, 'You don''t have permission to access')
QUALIFY row_number() OVER (PARTITION BY page.fetch_id ORDER BY download.fetched_at, download.fetch_id) = 1
