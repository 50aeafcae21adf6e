-- Stored rows whose URL flag is null or disagrees with the URL rule.
SELECT article_id, url, url_valid AS stored_flag, coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false) AS rule_flag
FROM warehouse_articles
WHERE url_valid IS NULL OR url_valid <> coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false)
