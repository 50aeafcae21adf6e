-- Landed pages per outcome; always six rows.
WITH p AS (
  SELECT CASE
      WHEN body IS NULL THEN 'no_body'
      WHEN NOT json_valid(body) THEN 'malformed'
      WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error') THEN 'api_error'
      WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'no_data'
      WHEN NOT list_bool_or(list_transform(range(CAST(json_array_length(body, '$.data') AS BIGINT)),
                 lambda i: json_type(json_extract(body, '$.data[' || i || ']')) = 'OBJECT')) IS TRUE THEN 'empty'
      ELSE 'records' END AS outcome
  FROM api_pages)
SELECT o.outcome, CAST(count(p.outcome) AS BIGINT) AS pages
FROM (VALUES ('records'), ('empty'), ('no_data'), ('api_error'), ('malformed'), ('no_body')) o(outcome)
LEFT JOIN p ON p.outcome = o.outcome
GROUP BY o.outcome
