-- Surviving articles with their id, the delivered position.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1)
SELECT ingest_seq AS article_id, title, source FROM kept
