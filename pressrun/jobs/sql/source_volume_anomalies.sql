-- Source-days with at least 10 loaded articles and more than 3x the source's median day.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY batch_date, title, source ORDER BY ingest_seq) = 1),
daily AS (SELECT batch_date, source, count(*) AS articles FROM kept GROUP BY batch_date, source),
usual AS (SELECT source, quantile_cont(articles, 0.5) AS usual FROM daily GROUP BY source)
SELECT d.batch_date, d.source, CAST(d.articles AS BIGINT) AS articles, u.usual, d.articles / u.usual AS ratio
FROM daily d JOIN usual u ON d.source IS NOT DISTINCT FROM u.source
WHERE d.articles >= 10 AND d.articles > 3.0 * u.usual
