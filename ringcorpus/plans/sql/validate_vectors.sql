-- Verdict of every stored vector against the 3,072-value index dimension.
SELECT id, url, chunk_id,
       CASE WHEN vector IS NULL THEN 'null'
            WHEN len(vector) <> 3072 THEN 'wrong_length'
            WHEN list_bool_or(list_transform(vector, lambda x: x IS NULL)) THEN 'null_value'
            WHEN list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
            WHEN list_bool_and(list_transform(vector, lambda x: x = 0)) THEN 'zero'
            ELSE 'ok' END AS verdict
FROM doc_chunks
