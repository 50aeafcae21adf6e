-- Groups of one source whose titles normalise equal but differ exactly.
WITH n AS (
  SELECT source, title,
         trim(regexp_replace(lower(nfc_normalize(title)), '[\x09-\x0D\x1C-\x1F\x85\p{Z}]+', ' ', 'g'), ' ') AS norm_title
  FROM article_feed WHERE title IS NOT NULL)
SELECT source, norm_title, CAST(count(DISTINCT title) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS rows
FROM n GROUP BY source, norm_title HAVING count(DISTINCT title) >= 2
