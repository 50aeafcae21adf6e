-- Per batch date: status, received, rejected, duplicates, invalid share, alert, loaded.
WITH t AS (
  SELECT *, coalesce(regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'), false) AS clean FROM article_feed),
k AS (
  SELECT * FROM t WHERE clean
  QUALIFY row_number() OVER (PARTITION BY batch_date, title, source ORDER BY ingest_seq) = 1),
r AS (
  SELECT batch_date, CAST(count(*) AS BIGINT) AS received,
         CAST(count(*) FILTER (WHERE NOT clean) AS BIGINT) AS rejected,
         CAST(count(*) FILTER (WHERE clean) AS BIGINT) AS clean_rows
  FROM t GROUP BY batch_date),
l AS (
  SELECT batch_date, CAST(count(*) AS BIGINT) AS loaded,
         CAST(count(*) FILTER (WHERE NOT coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false)) AS BIGINT) AS invalid
  FROM k GROUP BY batch_date)
SELECT r.batch_date,
       CASE WHEN coalesce(l.loaded, 0) > 0 THEN 'success' ELSE 'aborted' END AS status,
       r.received, r.rejected, CAST(r.clean_rows - coalesce(l.loaded, 0) AS BIGINT) AS duplicates,
       CASE WHEN coalesce(l.loaded, 0) = 0 THEN 0.0 ELSE 100.0 * l.invalid / l.loaded END AS invalid_pct,
       CASE WHEN coalesce(l.loaded, 0) = 0 THEN 0.0 ELSE 100.0 * l.invalid / l.loaded END > 10 AS alert,
       CAST(coalesce(l.loaded, 0) AS BIGINT) AS loaded
FROM r LEFT JOIN l ON r.batch_date = l.batch_date
