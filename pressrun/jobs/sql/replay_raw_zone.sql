-- Per batch date: first clean row of every exact (title, source) as fact rows.
SELECT ingest_seq AS article_id, batch_date, title, source, url, coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false) AS url_valid
FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
QUALIFY row_number() OVER (PARTITION BY batch_date, title, source ORDER BY ingest_seq) = 1
