-- Per batch date: finished attempts and their median and maximum duration in seconds.
SELECT batch_date, CAST(count(*) AS BIGINT) AS finished_runs,
       quantile_cont(epoch_us(finished_at) - epoch_us(started_at), 0.5) / 1e6 AS median_seconds,
       max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM fetch_runs WHERE finished_at IS NOT NULL GROUP BY batch_date
