-- Deduplicated feed as fact rows keyed against the stored dimension (null id when absent).
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1),
ids AS (SELECT source_name, min(source_id) AS source_id FROM warehouse_sources GROUP BY source_name)
SELECT k.ingest_seq AS article_id, ids.source_id, k.published_at, k.title, k.url,
       coalesce(starts_with(k.url, 'http://') OR starts_with(k.url, 'https://'), false) AS url_valid
FROM kept k LEFT JOIN ids ON k.source IS NOT DISTINCT FROM ids.source_name
