-- Per batch date: slots, attempts, failures, stops, finished slots, late starts.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, keywords, countries
                               ORDER BY attempt DESC NULLS LAST, started_at DESC NULLS LAST,
                                        run_id DESC NULLS LAST) = 1 AS is_latest,
         coalesce(last_stage = 'done' AND finished_at IS NOT NULL, false) AS finished
  FROM fetch_runs)
SELECT batch_date,
       CAST(count(DISTINCT (keywords, countries)) AS BIGINT) AS slots,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE http_status = 200 AND NOT finished) AS BIGINT) AS stopped,
       CAST(count(*) FILTER (WHERE is_latest AND finished) AS BIGINT) AS done_slots,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', started_at) AS DATE) > batch_date) AS BIGINT) AS late_starts
FROM r GROUP BY batch_date
