-- Latest fetch per url (exact repeats once) with fetch count and first fetch time.
WITH fetches AS (
    SELECT url, count(*) AS fetches, min(fetched_at) AS first_fetched_at FROM raw_pages GROUP BY url
), latest AS (
    SELECT * FROM (SELECT DISTINCT url, title, status, fetched_at, html, source FROM raw_pages)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC, title DESC) = 1
)
SELECT l.url, l.title, l.status, l.fetched_at, l.html, l.source, f.fetches, f.first_fetched_at
FROM latest l JOIN fetches f USING (url)
