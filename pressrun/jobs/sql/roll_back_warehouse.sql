-- The warehouse after the latest load but one: that date's fact, and every source loaded until then.
WITH loaded AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, title, source ORDER BY ingest_seq) AS rn FROM article_feed
    WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'))
  WHERE rn = 1),
days AS (SELECT batch_date, row_number() OVER (ORDER BY batch_date DESC) AS n FROM (SELECT DISTINCT batch_date FROM loaded)),
wanted AS (SELECT batch_date FROM days WHERE n = least(2, (SELECT count(*) FROM days))),
sources AS (SELECT DISTINCT source FROM loaded WHERE batch_date <= (SELECT batch_date FROM wanted)),
fact AS (SELECT * FROM loaded WHERE batch_date = (SELECT batch_date FROM wanted))
SELECT s.source AS source_name, f.ingest_seq AS article_id, f.title, f.published_at, f.url,
       CASE WHEN f.ingest_seq IS NOT NULL
            THEN coalesce(starts_with(f.url, 'http://') OR starts_with(f.url, 'https://'), FALSE) END AS url_valid
FROM sources s LEFT JOIN fact f ON s.source IS NOT DISTINCT FROM f.source
