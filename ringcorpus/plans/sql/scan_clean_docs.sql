-- The clean-document store with missing text read as ''.
SELECT url, coalesce(text, '') AS text FROM clean_docs
