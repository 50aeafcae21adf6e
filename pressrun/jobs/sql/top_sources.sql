-- Sources with more than five stored articles, largest first.
WITH c AS (
  SELECT source_id, count(*) AS article_count FROM warehouse_articles
  GROUP BY source_id HAVING count(*) > 5)
SELECT d.source_name, CAST(c.article_count AS BIGINT) AS article_count
FROM c JOIN warehouse_sources d ON c.source_id = d.source_id
ORDER BY article_count DESC, source_name NULLS FIRST
