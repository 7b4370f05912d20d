-- Each title of a topic on the day of its first appearance, scored.
SELECT topic, title, z, sentiment, min(seen)::DATE AS news_date
FROM topic_articles JOIN title_sentiment USING (title)
WHERE seen IS NOT NULL
GROUP BY ALL
