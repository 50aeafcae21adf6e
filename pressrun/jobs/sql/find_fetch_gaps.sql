-- Days without a finished fetch, listed one by one and joined to runs of consecutive ones.
WITH sub AS (SELECT keywords, countries, min(batch_date) AS first FROM fetch_runs GROUP BY ALL),
missing AS (
  SELECT s.keywords, s.countries, d::DATE AS day,
         (SELECT count(*) FROM fetch_runs r WHERE r.batch_date = d::DATE AND r.keywords = s.keywords AND r.countries = s.countries) AS tried
  FROM sub s, generate_series(s.first, (SELECT max(batch_date) FROM fetch_runs), INTERVAL 1 DAY) g(d)
  WHERE NOT EXISTS (SELECT 1 FROM fetch_runs r WHERE r.batch_date = d::DATE AND r.keywords = s.keywords AND r.countries = s.countries
                    AND r.last_stage = 'done' AND r.finished_at IS NOT NULL)),
numbered AS (SELECT *, day - (row_number() OVER (PARTITION BY keywords, countries ORDER BY day))::INT AS run FROM missing)
SELECT keywords, countries, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days, sum(tried)::BIGINT AS attempts
FROM numbered GROUP BY keywords, countries, run
