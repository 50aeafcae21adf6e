-- Stored fact joined to its sources, newest publication text first.
SELECT f.article_id, f.source_id, d.source_name, f.title, f.published_at, f.url_valid
FROM warehouse_articles f JOIN warehouse_sources d ON f.source_id = d.source_id
ORDER BY f.published_at DESC NULLS LAST, d.source_name NULLS FIRST
