-- Normalised source names with two or more exact spellings, and their feed rows.
WITH names AS (
  SELECT source AS name FROM article_feed WHERE source IS NOT NULL
  UNION SELECT source_name FROM warehouse_sources WHERE source_name IS NOT NULL),
n AS (
  SELECT name, trim(regexp_replace(lower(nfc_normalize(name)), '[\x09-\x0D\x1C-\x1F\x85\p{Z}]+', ' ', 'g'), ' ') AS norm_name
  FROM names),
f AS (SELECT source, count(*) AS c FROM article_feed GROUP BY source)
SELECT norm_name, CAST(count(*) AS BIGINT) AS spellings,
       CAST(coalesce(sum(f.c), 0) AS BIGINT) AS feed_rows
FROM n LEFT JOIN f ON f.source = n.name
GROUP BY norm_name HAVING count(*) >= 2
