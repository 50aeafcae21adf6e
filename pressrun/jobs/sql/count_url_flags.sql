-- Valid and invalid URLs among deduplicated articles; always two rows.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1),
flags AS (SELECT coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false) AS url_valid FROM kept)
SELECT v.url_valid, CAST(count(flags.url_valid) AS BIGINT) AS n
FROM (VALUES (true), (false)) v(url_valid)
LEFT JOIN flags ON flags.url_valid = v.url_valid
GROUP BY v.url_valid
