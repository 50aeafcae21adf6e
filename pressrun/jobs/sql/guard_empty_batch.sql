-- Clean rows per batch date and whether a load may proceed.
SELECT batch_date,
       CAST(count(*) FILTER (WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')) AS BIGINT) AS clean_rows,
       count(*) FILTER (WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')) > 0 AS proceed
FROM article_feed GROUP BY batch_date
