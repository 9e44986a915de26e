-- Urls whose latest fetch failed, or is more than 14 days older than 2026-04-01 UTC.
WITH latest AS (
    SELECT url, status, fetched_at FROM raw_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC) = 1
)
SELECT url, fetched_at AS last_fetched_at, status AS last_status,
       CASE WHEN status NOT BETWEEN 200 AND 299 THEN 'error' ELSE 'stale' END AS reason
FROM latest
WHERE status NOT BETWEEN 200 AND 299
   OR fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 14 DAY
