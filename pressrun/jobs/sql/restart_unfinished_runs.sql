-- Slots whose latest attempt did not finish, with the next attempt number.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, keywords, countries
                               ORDER BY attempt DESC NULLS LAST, started_at DESC NULLS LAST,
                                        run_id DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY batch_date, keywords, countries) AS attempts,
         max(attempt) OVER (PARTITION BY batch_date, keywords, countries) AS max_attempt
  FROM fetch_runs)
SELECT batch_date, keywords, countries, CAST(attempts AS BIGINT) AS attempts,
       run_id AS last_run_id, last_stage, http_status, CAST(max_attempt + 1 AS INTEGER) AS next_attempt
FROM r
WHERE rn = 1 AND NOT coalesce(last_stage = 'done' AND finished_at IS NOT NULL, false)
