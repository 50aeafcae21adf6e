-- Newest stored versus newest delivered publication text per source name.
WITH names AS (SELECT DISTINCT source_id, source_name FROM warehouse_sources),
stored AS (SELECT n.source_name, max(f.published_at) AS newest_stored
           FROM warehouse_articles f JOIN names n ON f.source_id = n.source_id GROUP BY n.source_name),
delivered AS (SELECT source AS source_name, max(published_at) AS newest_delivered
              FROM article_feed GROUP BY source)
SELECT coalesce(s.source_name, d.source_name) AS source_name, s.newest_stored, d.newest_delivered,
       coalesce(d.newest_delivered > s.newest_stored, false)
         OR (s.newest_stored IS NULL AND d.newest_delivered IS NOT NULL) AS lagging
FROM stored s FULL OUTER JOIN delivered d ON s.source_name IS NOT DISTINCT FROM d.source_name
