-- Delivered rows per source and URL class (first class that applies).
SELECT source,
  CASE
    WHEN url IS NULL THEN 'null'
    WHEN url = '' THEN 'empty'
    WHEN regexp_matches(url, '^[\x09-\x0D\x1C-\x1F\x85\p{Z}]') THEN 'leading_space'
    WHEN url IN ('http://', 'https://') THEN 'scheme_only'
    WHEN starts_with(url, 'https://') THEN 'https'
    WHEN starts_with(url, 'http://') THEN 'http'
    WHEN starts_with(lower(url), 'http://') OR starts_with(lower(url), 'https://') THEN 'wrong_case'
    WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN 'other_scheme'
    ELSE 'no_scheme' END AS url_class,
  CAST(count(*) AS BIGINT) AS rows
FROM article_feed GROUP BY ALL
