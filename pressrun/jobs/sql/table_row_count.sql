-- Rows of every landed and stored table.
SELECT 'fetch_runs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fetch_runs
UNION ALL SELECT 'api_pages', CAST(count(*) AS BIGINT) FROM api_pages
UNION ALL SELECT 'article_feed', CAST(count(*) AS BIGINT) FROM article_feed
UNION ALL SELECT 'warehouse_sources', CAST(count(*) AS BIGINT) FROM warehouse_sources
UNION ALL SELECT 'warehouse_articles', CAST(count(*) AS BIGINT) FROM warehouse_articles
