-- Rows whose title and description are not blank; nulls pass.
SELECT ingest_seq, title, description FROM article_feed
WHERE (title IS NULL OR regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'))
  AND (description IS NULL OR regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'))
