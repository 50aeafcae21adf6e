-- Stored dimension plus the batch dimension appended without any key check.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1)
SELECT source_id, source_name FROM warehouse_sources
UNION ALL
SELECT min(ingest_seq) + 1, source FROM kept GROUP BY source
