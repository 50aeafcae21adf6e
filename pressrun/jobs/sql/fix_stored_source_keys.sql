-- Every stored article with the lowest unshared id of its source name, where the name is clear.
WITH names AS (SELECT DISTINCT source_id, source_name FROM warehouse_sources),
single AS (SELECT * FROM names QUALIFY count(*) OVER (PARTITION BY source_id) = 1),
good AS (SELECT source_id, min(source_id) OVER (PARTITION BY source_name) AS good_id FROM single)
SELECT a.article_id, a.title, a.source_id AS old_source_id, g.good_id AS new_source_id,
       CASE WHEN g.good_id = a.source_id THEN 'kept'
            WHEN g.good_id IS NOT NULL THEN 'rekeyed'
            WHEN a.source_id IN (SELECT source_id FROM names) THEN 'ambiguous'
            ELSE 'orphan' END AS outcome
FROM warehouse_articles a LEFT JOIN good g ON g.source_id = a.source_id
