-- Rows per publication-time text class; always five rows.
WITH c AS (
  SELECT CASE
    WHEN published_at IS NULL THEN 'null'
    WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') THEN 'iso_offset'
    WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN 'iso_z'
    WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'space'
    ELSE 'other' END AS format
  FROM article_feed)
SELECT f.format, CAST(count(c.format) AS BIGINT) AS rows
FROM (VALUES ('iso_offset'), ('iso_z'), ('space'), ('null'), ('other')) f(format)
LEFT JOIN c ON c.format = f.format
GROUP BY f.format
