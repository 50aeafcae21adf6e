-- Pages yielding no article record, with the first reason that applies.
WITH p AS (
  SELECT page_id, run_id, http_status,
    CASE
      WHEN body IS NULL THEN 'no_body'
      WHEN NOT json_valid(body) THEN 'malformed'
      WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error') THEN 'api_error'
      WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'no_data'
      WHEN NOT list_bool_or(list_transform(range(CAST(json_array_length(body, '$.data') AS BIGINT)),
                 lambda i: json_type(json_extract(body, '$.data[' || i || ']')) = 'OBJECT')) IS TRUE THEN 'empty'
    END AS reason
  FROM api_pages)
SELECT page_id, run_id, http_status, reason FROM p WHERE reason IS NOT NULL
