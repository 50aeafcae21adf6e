-- Articles whose parsed publication instant lies in (batch_date, batch_date + 1 day], UTC.
WITH p AS (
  SELECT ingest_seq, batch_date, published_at,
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
SELECT ingest_seq, batch_date, published_at, published_ts
FROM p
WHERE published_ts > CAST(batch_date AS TIMESTAMP)
  AND published_ts <= CAST(batch_date AS TIMESTAMP) + INTERVAL 1 DAY
