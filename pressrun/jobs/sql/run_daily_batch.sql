-- Metrics of the daily batch for the latest delivered batch date.
WITH d AS (SELECT max(batch_date) AS day FROM article_feed),
t AS (SELECT *, coalesce(regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'), false) AS clean FROM article_feed WHERE batch_date = (SELECT day FROM d)),
k AS (SELECT * FROM t WHERE clean
      QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1),
c AS (SELECT (SELECT count(*) FROM t) AS received,
             (SELECT count(*) FROM t WHERE NOT clean) AS rejected,
             (SELECT count(*) FROM t WHERE clean) AS clean_rows,
             (SELECT count(*) FROM k) AS loaded,
             (SELECT count(*) FROM k WHERE NOT coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false)) AS invalid_urls,
             (SELECT count(DISTINCT source) + max(CASE WHEN source IS NULL THEN 1 ELSE 0 END) FROM k
              WHERE NOT EXISTS (SELECT 1 FROM warehouse_sources w WHERE w.source_name IS NOT DISTINCT FROM k.source)) AS new_sources)
SELECT (SELECT day FROM d) AS batch_date,
       CASE WHEN loaded > 0 THEN 'success' ELSE 'aborted' END AS status,
       CAST(received AS BIGINT) AS received, CAST(rejected AS BIGINT) AS rejected,
       CAST(clean_rows - loaded AS BIGINT) AS duplicates, CAST(loaded AS BIGINT) AS loaded,
       CAST(coalesce(new_sources, 0) AS BIGINT) AS new_sources, CAST(invalid_urls AS BIGINT) AS invalid_urls,
       CASE WHEN loaded = 0 THEN 0.0 ELSE 100.0 * invalid_urls / loaded END AS invalid_pct,
       CASE WHEN loaded = 0 THEN 0.0 ELSE 100.0 * invalid_urls / loaded END > 10 AS alert
FROM c
