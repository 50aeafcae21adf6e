-- Articles mentioning the default keyword (any case) for country 'br'.
SELECT ingest_seq, batch_date, title, description, source, country
FROM article_feed
WHERE (contains(lower(title), lower('Inteligência Artificial'))
       OR contains(lower(description), lower('Inteligência Artificial')))
  AND country IN ('br')
