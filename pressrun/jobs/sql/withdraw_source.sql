-- Items, removed, unclear and kept per table when one publisher's names are withdrawn.
WITH names(n) AS (VALUES ('Gazeta do Quintal'), ('GAZETA DO QUINTAL'), ('Gazeta do Quintal ')),
lists AS (
  SELECT body, CAST(unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS INTEGER) AS position
  FROM api_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
records AS (SELECT json_extract(body, '$.data[' || position || ']') AS rec FROM lists),
ids AS (
  SELECT source_id, bool_or(coalesce(source_name IN (SELECT n FROM names), FALSE)) AS hit,
         bool_and(coalesce(source_name IN (SELECT n FROM names), FALSE)) AS every
  FROM warehouse_sources GROUP BY source_id),
counts AS (
  SELECT 'api_pages' AS table_name, count(*) AS items, count(*) FILTER (WHERE rec->>'source' IN (SELECT n FROM names)) AS removed, 0 AS unclear
  FROM records WHERE json_type(rec) = 'OBJECT'
  UNION ALL SELECT 'article_feed', count(*), count(*) FILTER (WHERE source IN (SELECT n FROM names)), 0 FROM article_feed
  UNION ALL SELECT 'warehouse_sources', count(*), count(*) FILTER (WHERE source_name IN (SELECT n FROM names)), 0 FROM warehouse_sources
  UNION ALL SELECT 'warehouse_articles', count(*), count(*) FILTER (WHERE hit AND every), count(*) FILTER (WHERE hit AND NOT every)
  FROM warehouse_articles LEFT JOIN ids USING (source_id))
SELECT table_name, items, removed, unclear, items - removed - unclear AS kept FROM counts
