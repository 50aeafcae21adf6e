-- Batch dates whose invalid-URL share among loaded articles is above ten percent.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY batch_date, title, source ORDER BY ingest_seq) = 1),
c AS (SELECT batch_date, CAST(count(*) AS BIGINT) AS loaded,
             CAST(count(*) FILTER (WHERE NOT coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false)) AS BIGINT) AS invalid
      FROM kept GROUP BY batch_date)
SELECT batch_date, loaded, invalid, 100.0 * invalid / loaded AS invalid_pct
FROM c WHERE 100.0 * invalid / loaded > 10
