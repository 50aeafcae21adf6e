-- Whole feed as one batch keyed against the stored dimension plus new sources.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1),
batch AS (SELECT source, min(ingest_seq) AS first_seq FROM kept GROUP BY source),
m AS (SELECT coalesce(max(source_id), 0) AS m FROM warehouse_sources),
new AS (
  SELECT source AS source_name, (SELECT m FROM m) + first_seq + 1 AS source_id FROM batch
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_sources d WHERE d.source_name IS NOT DISTINCT FROM batch.source)),
ids AS (
  SELECT source_name, min(source_id) AS source_id FROM (
    SELECT source_id, source_name FROM warehouse_sources UNION ALL SELECT source_id, source_name FROM new)
  GROUP BY source_name)
SELECT k.ingest_seq AS article_id, ids.source_id, k.published_at, k.title, k.url, coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false) AS url_valid
FROM kept k JOIN ids ON k.source IS NOT DISTINCT FROM ids.source_name
