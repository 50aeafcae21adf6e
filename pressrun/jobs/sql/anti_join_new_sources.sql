-- Delivered source names with no equal stored name (null-safe).
SELECT DISTINCT a.source AS source_name FROM article_feed a
WHERE NOT EXISTS (SELECT 1 FROM warehouse_sources d
                  WHERE d.source_name IS NOT DISTINCT FROM a.source)
