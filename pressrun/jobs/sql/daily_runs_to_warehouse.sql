-- Per batch date: rows its run loads, sources first stored by it, and the rows stored after it.
WITH clean AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')),
first_stored AS (SELECT source, min(batch_date) AS batch_date FROM clean GROUP BY source),
runs AS (
  SELECT d.batch_date,
         (SELECT count(*) FROM clean c WHERE c.batch_date = d.batch_date) AS clean_rows,
         (SELECT count(*) FROM (SELECT DISTINCT batch_date, title, source FROM clean) k WHERE k.batch_date = d.batch_date) AS loaded,
         (SELECT count(*) FROM first_stored f WHERE f.batch_date = d.batch_date) AS new_sources
  FROM (SELECT DISTINCT batch_date FROM article_feed) d)
SELECT batch_date, loaded, new_sources,
       CAST(sum(clean_rows) OVER (ORDER BY batch_date) AS BIGINT) AS raw_rows,
       CAST(sum(new_sources) OVER (ORDER BY batch_date) AS BIGINT) AS stored_sources,
       coalesce(last_value(nullif(loaded, 0) IGNORE NULLS) OVER (ORDER BY batch_date), 0) AS stored_articles
FROM runs
