-- Stored articles of the source named exactly 'Gazeta do Quintal'.
SELECT * FROM warehouse_articles f
WHERE f.source_id IN (SELECT source_id FROM warehouse_sources WHERE source_name = 'Gazeta do Quintal')
