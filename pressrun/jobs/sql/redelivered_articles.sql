-- Delivered rows whose exact (title, source) is a stored business key.
WITH names AS (SELECT DISTINCT source_id, source_name FROM warehouse_sources),
k AS (
  SELECT f.title, n.source_name, min(f.article_id) AS stored_article_id,
         CAST(count(*) AS BIGINT) AS stored_rows
  FROM warehouse_articles f JOIN names n ON f.source_id = n.source_id
  GROUP BY f.title, n.source_name)
SELECT a.ingest_seq, a.batch_date, a.title, a.source, k.stored_article_id, k.stored_rows
FROM article_feed a JOIN k ON a.title = k.title AND a.source IS NOT DISTINCT FROM k.source_name
