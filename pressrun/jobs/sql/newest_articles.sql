-- The 100 most recently published articles by parsed instant, then position.
WITH p AS (
  SELECT ingest_seq, published_at, title, source,
    CASE
      WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
        THEN try_cast(replace(substr(published_at, 1, 19), 'T', ' ') AS TIMESTAMP)
             - (CASE WHEN substr(published_at, 20, 1) = '+' THEN 1 ELSE -1 END)
               * (CAST(substr(published_at, 21, 2) AS INTEGER) * INTERVAL 1 HOUR
                  + CAST(substr(published_at, 24, 2) AS INTEGER) * INTERVAL 1 MINUTE)
      WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN try_cast(replace(substr(published_at, 1, 19), 'T', ' ') AS TIMESTAMP)
      WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_cast(published_at AS TIMESTAMP)
    END AS published_ts
  FROM article_feed)
SELECT CAST(row_number() OVER (ORDER BY published_ts DESC, ingest_seq) AS INTEGER) AS rank,
       ingest_seq, published_at, published_ts, title, source
FROM p WHERE published_ts IS NOT NULL
ORDER BY published_ts DESC, ingest_seq
LIMIT 100
