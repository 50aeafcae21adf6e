-- URL flag: starts with http:// or https://, case-sensitive; null is false.
SELECT ingest_seq, url, coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false) AS url_valid FROM article_feed
