-- Count each topic's articles on every day, empty ones included, and what one request would keep.
WITH topic_days AS (SELECT * FROM (SELECT DISTINCT topic FROM english_hits), (FROM calendar_days))
SELECT days.topic, obs_date AS news_date, count(seen_at) AS n_articles, least(count(seen_at), 250) AS n_kept
FROM topic_days AS days
LEFT JOIN english_hits AS hits ON hits.topic = days.topic AND seen_at::DATE = obs_date
GROUP BY ALL
