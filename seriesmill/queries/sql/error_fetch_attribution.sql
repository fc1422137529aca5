-- Each error of a series with the last fetch of its page in the 24 hours before.
SELECT id, log.series_id, timestamp, fetch_id,
       CASE WHEN fetch_id IS NULL THEN 'none'
            WHEN html IS NULL THEN 'failed'
            WHEN contains(html, 'Access Denied')
              OR contains(html, 'You don''t have permission to access') THEN 'blocked'
            ELSE 'usable' END AS page_state
FROM update_log AS log
LEFT JOIN series_pages AS page
       ON page.series_id = log.series_id AND fetched_at BETWEEN timestamp - INTERVAL 24 HOURS AND timestamp
WHERE status = 'ERROR' AND log.series_id <> 'SYSTEM'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
