-- Batch sources with no stored name, with ids above every stored id.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1),
batch AS (SELECT source, min(ingest_seq) AS first_seq FROM kept GROUP BY source),
m AS (SELECT coalesce(max(source_id), 0) AS m FROM warehouse_sources),
new AS (
  SELECT source AS source_name, (SELECT m FROM m) + first_seq + 1 AS source_id FROM batch
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_sources d WHERE d.source_name IS NOT DISTINCT FROM batch.source))
SELECT source_id, source_name FROM new
