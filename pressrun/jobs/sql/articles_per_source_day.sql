-- Loaded articles per batch date and source (dedup within the date).
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY batch_date, title, source ORDER BY ingest_seq) = 1)
SELECT batch_date, source, CAST(count(*) AS BIGINT) AS articles
FROM kept GROUP BY batch_date, source
