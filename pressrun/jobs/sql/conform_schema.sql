-- Every landed record with the six article fields and whether 'author' was present.
WITH good AS (
  SELECT page_id, run_id, body FROM api_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND NOT list_contains(json_keys(body), 'error')
    AND json_type(body, '$.data') = 'ARRAY'),
elems AS (
  SELECT page_id, run_id, CAST(unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS INTEGER) AS position, body
  FROM good),
recs AS (
  SELECT page_id, run_id, position, json_extract(body, '$.data[' || position || ']') AS rec
  FROM elems)
SELECT page_id, position, list_contains(json_keys(rec), 'author') AS author_present,
       rec->>'title' AS title, rec->>'description' AS description, rec->>'source' AS source,
       rec->>'author' AS author, rec->>'url' AS url, rec->>'published_at' AS published_at
FROM recs WHERE json_type(rec) = 'OBJECT'
