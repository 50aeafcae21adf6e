-- Per source of clean rows: clean rows, distinct titles, duplicates, exact repeats.
WITH c AS (SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')),
r AS (
  SELECT source, row_number() OVER (
           PARTITION BY title, description, source, author, url, published_at,
                        category, language, country, image
           ORDER BY ingest_seq) > 1 AS repeat, title
  FROM c)
SELECT source, CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(count(DISTINCT title) AS BIGINT) AS distinct_titles,
       CAST(count(*) - count(DISTINCT title) AS BIGINT) AS duplicates,
       CAST(count(*) FILTER (WHERE repeat) AS BIGINT) AS exact_repeats
FROM r GROUP BY source
