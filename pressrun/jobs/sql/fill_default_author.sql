-- Author or the default label, and whether the label was applied.
SELECT ingest_seq,
       CASE WHEN regexp_matches(author, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') THEN author ELSE 'Autor Desconhecido' END AS author,
       NOT coalesce(regexp_matches(author, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]'), false) AS author_defaulted
FROM article_feed
