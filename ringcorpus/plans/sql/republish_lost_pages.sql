WITH latest AS (
  SELECT url, title, status, html, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC NULLS LAST, title DESC NULLS LAST, status DESC NULLS LAST) AS place
  FROM raw_pages WHERE url IS NOT NULL
), arrived AS (
  SELECT url, max(received_at) AS last_received_at FROM page_receipts GROUP BY url
)
SELECT url, title, status, html, fetched_at, last_received_at
FROM latest LEFT JOIN arrived USING (url)
WHERE place = 1 AND (last_received_at IS NULL OR last_received_at < fetched_at - INTERVAL 10 MINUTE)
