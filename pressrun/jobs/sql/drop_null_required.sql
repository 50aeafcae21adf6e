-- Rows whose title and description are both present.
SELECT ingest_seq, title, description FROM article_feed
WHERE title IS NOT NULL AND description IS NOT NULL
