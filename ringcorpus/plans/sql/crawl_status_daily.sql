-- Fetch outcomes per UTC day, lower-cased host and status.
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)', 1)) AS host,
       status,
       count(*) AS fetches,
       count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE html IS NULL OR html = '') AS empty_html
FROM raw_pages
GROUP BY ALL
