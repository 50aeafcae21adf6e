-- The first clean row of every exact (title, source), with the keywords of all runs that delivered it.
WITH clean AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')),
topics AS (
  SELECT c.title, c.source, list_sort(list(DISTINCT r.keywords)) AS topics
  FROM clean c JOIN fetch_runs r ON r.run_id = c.run_id
  GROUP BY c.title, c.source),
p AS (
  SELECT *,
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
  FROM clean QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY ingest_seq) = 1)
SELECT p.ingest_seq AS article_id, p.batch_date, p.title, p.description, p.source, p.language, p.published_ts,
       coalesce(t.topics, []) AS topics
FROM p LEFT JOIN topics t ON t.title = p.title AND t.source IS NOT DISTINCT FROM p.source
