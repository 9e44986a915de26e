-- The 100 query terms used by most search and QA requests.
WITH r AS (
    SELECT client, list_distinct(regexp_extract_all(strip_accents(lower(q)), '[\p{L}\p{N}]+')) AS terms
    FROM api_requests WHERE route IN ('/search', '/qa') AND q IS NOT NULL
), t AS (
    SELECT unnest(terms) AS term, client FROM r
), a AS (
    SELECT term, count(*) AS requests, count(DISTINCT client) AS clients FROM t GROUP BY term
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, term) AS INTEGER) AS rank, term, requests, clients
FROM a
ORDER BY requests DESC, term
LIMIT 100
