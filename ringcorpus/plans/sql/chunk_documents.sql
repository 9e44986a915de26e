-- Consecutive 3,200-character slices of every non-empty clean text.
SELECT url, CAST(i AS INTEGER) AS chunk_id, substring(text, i * 3200 + 1, 3200) AS text
FROM (
    SELECT url, text, unnest(range(0, CAST(ceil(length(text) / 3200.0) AS BIGINT))) AS i
    FROM clean_docs WHERE text IS NOT NULL AND text <> ''
)
