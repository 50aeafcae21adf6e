-- Later deliveries of a business key per source and days since its first delivery.
WITH c AS (SELECT title, source, ingest_seq, batch_date FROM article_feed
           WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')),
f AS (SELECT title, source, min(ingest_seq) AS first_seq, arg_min(batch_date, ingest_seq) AS first_date
      FROM c GROUP BY title, source)
SELECT c.source, CAST(c.batch_date - f.first_date AS INTEGER) AS delay_days, CAST(count(*) AS BIGINT) AS copies
FROM c JOIN f ON c.title = f.title AND c.source IS NOT DISTINCT FROM f.source
WHERE c.ingest_seq <> f.first_seq
GROUP BY c.source, delay_days
