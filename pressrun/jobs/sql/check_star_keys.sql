-- Violations of the documented primary and foreign keys; always six rows.
SELECT 'dim_duplicate_id' AS rule, CAST((SELECT count(*) FROM (
          SELECT source_id FROM warehouse_sources WHERE source_id IS NOT NULL
          GROUP BY source_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'dim_null_id', CAST((SELECT count(*) FROM warehouse_sources WHERE source_id IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_duplicate_id', CAST((SELECT count(*) FROM (
          SELECT article_id FROM warehouse_articles WHERE article_id IS NOT NULL
          GROUP BY article_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'fact_null_id', CAST((SELECT count(*) FROM warehouse_articles WHERE article_id IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_null_fk', CAST((SELECT count(*) FROM warehouse_articles WHERE source_id IS NULL) AS BIGINT)
UNION ALL SELECT 'fact_orphan', CAST((SELECT count(*) FROM warehouse_articles f
          WHERE f.source_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM warehouse_sources d WHERE d.source_id = f.source_id)) AS BIGINT)
