-- Invalid-URL share among deduplicated articles and the alert above 10 percent.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1),
c AS (SELECT CAST(count(*) AS BIGINT) AS total,
             CAST(count(*) FILTER (WHERE NOT coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false)) AS BIGINT) AS invalid FROM kept)
SELECT total, invalid,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * invalid / total END AS invalid_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * invalid / total END > 10 AS alert
FROM c
