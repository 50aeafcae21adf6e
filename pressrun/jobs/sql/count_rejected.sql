-- Rejected rows split into missing and blank required fields.
SELECT CAST(count(*) AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE title IS NULL OR description IS NULL) AS BIGINT) AS rejected_null,
       CAST(count(*) FILTER (WHERE title IS NOT NULL AND description IS NOT NULL
                             AND NOT (regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'))) AS BIGINT) AS rejected_blank,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'), false)) AS BIGINT) AS rejected
FROM article_feed
