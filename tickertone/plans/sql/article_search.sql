-- Run every search that was ever sent over the whole archive, by phrase, language and time.
SELECT DISTINCT keywords, lang_code, seen_at, link, title
FROM found_articles
WHERE seen_at BETWEEN TIMESTAMP '2019-03-01' AND TIMESTAMP '2023-03-01'
