-- The first dimension: one row per source of kept rows, id = lowest kept position + 1.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1)
SELECT min(ingest_seq) + 1 AS source_id, source AS source_name FROM kept GROUP BY source
