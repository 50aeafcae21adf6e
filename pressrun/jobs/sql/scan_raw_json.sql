-- Clean rows per batch date, author defaulted, with their 0-based position in delivery order.
SELECT batch_date, CAST(row_number() OVER (PARTITION BY batch_date ORDER BY ingest_seq) - 1 AS INTEGER) AS position,
       title, description, source,
       CASE WHEN regexp_matches(author, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') THEN author ELSE 'Autor Desconhecido' END AS author,
       url, published_at
FROM article_feed WHERE regexp_matches(title, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]') AND regexp_matches(description, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]')
