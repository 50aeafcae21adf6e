-- Top-level keys of landed records: pages, records and JSON-null values.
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
  FROM elems),
objs AS (SELECT page_id, rec FROM recs WHERE json_type(rec) = 'OBJECT'),
keys AS (SELECT page_id, rec, unnest(json_keys(rec)) AS key_name FROM objs)
SELECT key_name, CAST(count(DISTINCT page_id) AS BIGINT) AS pages, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE json_type(json_extract(rec, '$."' || key_name || '"')) = 'NULL') AS BIGINT) AS null_values
FROM keys GROUP BY key_name
