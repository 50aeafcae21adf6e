-- Clean rows, distinct exact (title, source) keys and duplicates over the whole feed.
WITH c AS (SELECT title, source FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'))
SELECT CAST(count(*) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT title, source FROM c)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT title, source FROM c)) AS BIGINT) AS duplicates
FROM c
