-- Every row tagged rejected, duplicate or loaded within its batch date.
WITH t AS (
  SELECT ingest_seq, batch_date, title, source,
         coalesce(regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'), false) AS clean
  FROM article_feed),
f AS (
  SELECT min(ingest_seq) AS ingest_seq FROM t WHERE clean
  GROUP BY batch_date, title, source)
SELECT t.ingest_seq, t.batch_date,
       CASE WHEN NOT t.clean THEN 'rejected'
            WHEN f.ingest_seq IS NULL THEN 'duplicate'
            ELSE 'loaded' END AS outcome
FROM t LEFT JOIN f ON t.ingest_seq = f.ingest_seq
