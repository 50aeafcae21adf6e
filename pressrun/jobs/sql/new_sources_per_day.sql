-- Per batch date: sources first seen that day and not stored, and the running total.
WITH c AS (SELECT batch_date, source FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')),
first AS (SELECT source, min(batch_date) AS batch_date FROM c GROUP BY source),
new AS (
  SELECT batch_date, count(*) AS n FROM first
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_sources d WHERE d.source_name IS NOT DISTINCT FROM first.source)
  GROUP BY batch_date),
days AS (SELECT DISTINCT batch_date FROM c)
SELECT days.batch_date, CAST(coalesce(new.n, 0) AS BIGINT) AS new_sources,
       CAST(sum(coalesce(new.n, 0)) OVER (ORDER BY days.batch_date) AS BIGINT) AS cumulative_new
FROM days LEFT JOIN new ON days.batch_date = new.batch_date
