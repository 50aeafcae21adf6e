-- Per source of clean rows: greatest publication text (null last), ties to lowest position.
SELECT source, ingest_seq, title, published_at FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
QUALIFY row_number() OVER (PARTITION BY source ORDER BY published_at DESC NULLS LAST, ingest_seq) = 1
