-- Batch stamp, raw file name and rows per batch date.
SELECT batch_date, strftime(batch_date, '%y%m%d') AS batch_stamp,
       'noticias_brutas_' || strftime(batch_date, '%y%m%d') || '.json' AS raw_file,
       CAST(count(*) AS BIGINT) AS rows
FROM article_feed GROUP BY batch_date
