-- Rows that start a version: the first of an article, or those that differ from the row before.
WITH clean AS (
  SELECT * FROM article_feed
  WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(description) OVER w AS d, lag(url) OVER w AS u, lag(published_at) OVER w AS p
  FROM clean WINDOW w AS (PARTITION BY title, source ORDER BY batch_date, ingest_seq)),
starts AS (
  SELECT * FROM compared
  WHERE n = 1 OR description IS DISTINCT FROM d OR url IS DISTINCT FROM u OR published_at IS DISTINCT FROM p)
SELECT ingest_seq, title, source, (row_number() OVER v)::INT AS version, description, url, published_at,
       batch_date AS valid_from, lead(batch_date) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY title, source ORDER BY batch_date, ingest_seq)
