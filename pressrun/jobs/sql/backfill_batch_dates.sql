-- Sources added by replaying the incremental dimension load date by date.
WITH c AS (SELECT batch_date, source, ingest_seq FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')),
per_day AS (SELECT source, batch_date, min(ingest_seq) AS first_seq FROM c GROUP BY source, batch_date),
per_source AS (SELECT source, min(batch_date) AS first_batch_date, arg_min(first_seq, batch_date) AS first_seq
               FROM per_day GROUP BY source),
new AS (SELECT * FROM per_source p
        WHERE NOT EXISTS (SELECT 1 FROM warehouse_sources d WHERE d.source_name IS NOT DISTINCT FROM p.source)),
step AS (SELECT first_batch_date, max(first_seq) + 1 AS step FROM new GROUP BY first_batch_date),
off AS (SELECT first_batch_date,
               coalesce(sum(step) OVER (ORDER BY first_batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS added
        FROM step)
SELECT n.source AS source_name,
       CAST((SELECT coalesce(max(source_id), 0) FROM warehouse_sources) + o.added + n.first_seq + 1 AS BIGINT) AS source_id,
       n.first_batch_date
FROM new n JOIN off o ON n.first_batch_date = o.first_batch_date
