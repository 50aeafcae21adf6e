-- Stored fact joined to the stored dimension on the source id.
SELECT f.article_id, f.source_id, d.source_name, f.title, f.published_at, f.url_valid
FROM warehouse_articles f JOIN warehouse_sources d ON f.source_id = d.source_id
