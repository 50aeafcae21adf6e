-- First five rows of the dimension and of the fact by id.
SELECT * FROM (
  SELECT 'warehouse_sources' AS table_name,
         CAST(row_number() OVER (ORDER BY source_id, source_name NULLS FIRST) AS INTEGER) AS position,
         source_id AS id, source_name AS label
  FROM warehouse_sources
  UNION ALL
  SELECT 'warehouse_articles',
         CAST(row_number() OVER (ORDER BY article_id, title NULLS FIRST) AS INTEGER),
         article_id, title
  FROM warehouse_articles)
WHERE position <= 5
