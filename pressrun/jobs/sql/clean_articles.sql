-- Clean rows with a defaulted author; all other values untouched.
SELECT ingest_seq, run_id, batch_date, title, description, source,
       CASE WHEN regexp_matches(author, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') THEN author ELSE 'Autor Desconhecido' END AS author,
       url, published_at, category, language, country, image
FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
