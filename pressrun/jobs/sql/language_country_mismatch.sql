-- Loaded articles per subscription, country and language that is not among the country's most frequent ones.
WITH loaded AS (
  SELECT * FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
  QUALIFY row_number() OVER (PARTITION BY batch_date, title, source ORDER BY ingest_seq) = 1),
counted AS (
  SELECT r.keywords, r.countries, l.country, l.language
  FROM loaded l LEFT JOIN fetch_runs r ON r.run_id = l.run_id
  WHERE l.country IS NOT NULL AND l.language IS NOT NULL),
usual AS (
  SELECT country, language FROM counted GROUP BY country, language
  QUALIFY rank() OVER (PARTITION BY country ORDER BY count(*) DESC) = 1),
per_language AS (
  SELECT keywords, countries, country, language, count(*) AS articles,
         100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY keywords, countries, country) AS pct
  FROM counted GROUP BY keywords, countries, country, language)
SELECT * FROM per_language p
WHERE NOT EXISTS (SELECT 1 FROM usual u WHERE u.country = p.country AND u.language = p.language)
