-- Per fetch slot: attempts, landed pages, pages with records, records and feed rows.
WITH recs AS (
  SELECT p.run_id, p.page_id,
    CASE WHEN p.body IS NOT NULL AND json_valid(p.body) AND json_type(p.body) = 'OBJECT'
              AND NOT list_contains(json_keys(p.body), 'error')
              AND json_type(p.body, '$.data') = 'ARRAY'
         THEN coalesce(list_sum(list_transform(range(CAST(json_array_length(p.body, '$.data') AS BIGINT)),
                lambda i: CASE WHEN json_type(json_extract(p.body, '$.data[' || i || ']')) = 'OBJECT' THEN 1 ELSE 0 END)), 0)
         ELSE 0 END AS records
  FROM api_pages p),
pc AS (SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE records > 0) AS pages_with_records,
              sum(records) AS records FROM recs GROUP BY run_id),
fc AS (SELECT run_id, count(*) AS feed_rows,
              count(*) FILTER (WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')) AS clean_rows
       FROM article_feed GROUP BY run_id)
SELECT r.batch_date, r.keywords, r.countries, CAST(count(*) AS BIGINT) AS attempts,
       CAST(coalesce(sum(pc.pages), 0) AS BIGINT) AS pages,
       CAST(coalesce(sum(pc.pages_with_records), 0) AS BIGINT) AS pages_with_records,
       CAST(coalesce(sum(pc.records), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(fc.feed_rows), 0) AS BIGINT) AS feed_rows,
       CAST(coalesce(sum(fc.clean_rows), 0) AS BIGINT) AS clean_rows
FROM fetch_runs r LEFT JOIN pc ON r.run_id = pc.run_id LEFT JOIN fc ON r.run_id = fc.run_id
GROUP BY r.batch_date, r.keywords, r.countries
