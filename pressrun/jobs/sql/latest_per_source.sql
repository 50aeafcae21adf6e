-- Latest stored article per source name by publication text, null last.
SELECT source_name, title, published_at FROM (
  SELECT d.source_name, f.title, f.published_at,
         row_number() OVER (PARTITION BY d.source_name
                            ORDER BY f.published_at DESC NULLS LAST, f.article_id, f.title) AS rn
  FROM warehouse_articles f JOIN warehouse_sources d ON f.source_id = d.source_id)
WHERE rn = 1
