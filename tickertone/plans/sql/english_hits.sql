-- What a search for English articles can find.
SELECT DISTINCT topic, seen AS seen_at, link, title
FROM topic_articles
WHERE lang = 'English' AND seen::DATE IN (FROM calendar_days)
