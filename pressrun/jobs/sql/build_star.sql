-- Whole feed as one batch: fact rows keyed to the batch's own source ids.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1),
dim AS (SELECT source, min(ingest_seq) + 1 AS source_id FROM kept GROUP BY source)
SELECT k.ingest_seq AS article_id, d.source_id, k.published_at, k.title, k.url, coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false) AS url_valid
FROM kept k JOIN dim d ON k.source IS NOT DISTINCT FROM d.source
