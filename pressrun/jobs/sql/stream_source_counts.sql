-- Loaded articles per source, deduplicating within each batch date.
SELECT source, CAST(count(*) AS BIGINT) AS articles FROM (
  SELECT DISTINCT batch_date, title, source FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'))
GROUP BY source
