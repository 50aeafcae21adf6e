-- Clean rows with a defaulted author, as the streamed raw zone holds them.
SELECT ingest_seq, batch_date, title, description, source,
       CASE WHEN regexp_matches(author, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') THEN author ELSE 'Autor Desconhecido' END AS author,
       url, published_at
FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
