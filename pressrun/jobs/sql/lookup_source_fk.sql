-- Every delivered row with the lowest stored id of its exact source name.
WITH ids AS (SELECT source_name, min(source_id) AS source_id FROM warehouse_sources GROUP BY source_name)
SELECT a.ingest_seq, a.source, ids.source_id
FROM article_feed a LEFT JOIN ids ON a.source IS NOT DISTINCT FROM ids.source_name
