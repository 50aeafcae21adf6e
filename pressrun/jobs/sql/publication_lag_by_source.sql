-- Loaded articles per batch date and source that are stale, future-dated or unparsed.
WITH kept AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY batch_date, title, source ORDER BY ingest_seq) = 1),
p AS (
  SELECT batch_date, source,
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
    END AS ts
  FROM kept)
SELECT batch_date, source, CAST(count(*) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE ts < CAST(batch_date AS TIMESTAMP) - INTERVAL 1 DAY) AS BIGINT) AS stale,
       CAST(count(*) FILTER (WHERE ts > CAST(batch_date AS TIMESTAMP) + INTERVAL 1 DAY) AS BIGINT) AS future,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS unparsed
FROM p GROUP BY batch_date, source
