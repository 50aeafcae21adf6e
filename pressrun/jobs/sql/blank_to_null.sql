-- Author with blank values turned into null.
SELECT ingest_seq, CASE WHEN regexp_matches(author, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') THEN author END AS author
FROM article_feed
