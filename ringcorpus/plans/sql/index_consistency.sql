-- Chunk sets of the vector index checked against the clean texts.
WITH c AS (
    SELECT url, count(*) AS chunks, count(DISTINCT chunk_id) AS ids,
           string_agg(coalesce(text, ''), '' ORDER BY chunk_id, id) AS joined
    FROM doc_chunks GROUP BY url
), d AS (
    SELECT url, coalesce(text, '') AS text FROM clean_docs
), both_sides AS (
    SELECT coalesce(d.url, c.url) AS url, d.url IS NOT NULL AS has_doc, d.text,
           coalesce(c.chunks, 0) AS chunks, c.ids, c.joined,
           CASE WHEN d.url IS NULL THEN 0 ELSE CAST(ceil(length(d.text) / 3200.0) AS BIGINT) END AS expected
    FROM d FULL OUTER JOIN c ON d.url = c.url
)
SELECT url, CAST(chunks AS BIGINT) AS chunks, CAST(expected AS BIGINT) AS expected,
       CASE WHEN NOT has_doc THEN 'orphan'
            WHEN expected > 0 AND chunks = 0 THEN 'missing'
            WHEN chunks > 0 AND (joined <> text OR ids <> chunks) THEN 'stale'
            ELSE 'ok' END AS status
FROM both_sides
