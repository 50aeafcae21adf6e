-- Metrics of the daily job from landed pages of the latest fetched batch date.
WITH d AS (SELECT max(batch_date) AS day FROM fetch_runs),
pg AS (SELECT p.* FROM api_pages p
       WHERE p.run_id IN (SELECT run_id FROM fetch_runs WHERE batch_date = (SELECT day FROM d))),
bad AS (SELECT count(*) AS n FROM pg
        WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
           OR list_contains(json_keys(body), 'error')
           OR coalesce(json_type(body, '$.data'), '') <> 'ARRAY'),
good AS (SELECT * FROM pg
         WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'error')
           AND json_type(body, '$.data') = 'ARRAY'),
elems AS (SELECT page_id, fetched_at, CAST(unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS INTEGER) AS position, body FROM good),
recs AS (SELECT page_id, fetched_at, position, json_extract(body, '$.data[' || position || ']') AS rec FROM elems),
t AS (SELECT row_number() OVER (ORDER BY fetched_at, page_id, position) AS seq,
             rec->>'title' AS title, rec->>'description' AS description, rec->>'source' AS source,
             rec->>'url' AS url
      FROM recs WHERE json_type(rec) = 'OBJECT'),
t2 AS (SELECT *, coalesce(regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'), false) AS clean FROM t),
k AS (SELECT * FROM t2 WHERE clean QUALIFY row_number() OVER (PARTITION BY title, source ORDER BY seq) = 1),
c AS (SELECT (SELECT count(*) FROM t2) AS received, (SELECT count(*) FROM t2 WHERE NOT clean) AS rejected,
             (SELECT count(*) FROM t2 WHERE clean) AS clean_rows, (SELECT count(*) FROM k) AS loaded,
             (SELECT count(*) FROM k WHERE NOT coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false)) AS invalid)
SELECT (SELECT day FROM d) AS batch_date,
       CASE WHEN loaded > 0 THEN 'success' ELSE 'aborted' END AS status,
       CAST((SELECT n FROM bad) AS BIGINT) AS bad_pages,
       CAST(received AS BIGINT) AS received, CAST(rejected AS BIGINT) AS rejected,
       CAST(clean_rows - loaded AS BIGINT) AS duplicates, CAST(loaded AS BIGINT) AS loaded,
       CASE WHEN loaded = 0 THEN 0.0 ELSE 100.0 * invalid / loaded END AS invalid_pct,
       CASE WHEN loaded = 0 THEN 0.0 ELSE 100.0 * invalid / loaded END > 10 AS alert
FROM c
