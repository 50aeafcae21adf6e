-- Per source of the deduplicated feed: total, invalid URLs and their share.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1)
SELECT source AS source_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE NOT coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false)) AS BIGINT) AS invalid,
       100.0 * count(*) FILTER (WHERE NOT coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false)) / count(*) AS invalid_pct
FROM kept GROUP BY source
