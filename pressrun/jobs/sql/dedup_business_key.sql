-- First row of every exact (title, source) over all rows, with its copies.
SELECT ingest_seq, batch_date, title, source, url, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY title, source) AS copies,
         row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) AS rn
  FROM article_feed)
WHERE rn = 1
