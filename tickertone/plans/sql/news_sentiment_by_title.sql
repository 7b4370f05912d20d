-- Score every distinct prepared title, and overwrite `by_title` for each feed and topic.
SELECT feed, topic, title, sentiment, news_date, link
FROM news_prepare JOIN title_sentiment USING (title)
WHERE news_date IS NOT NULL AND link IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, topic, title ORDER BY news_date, link) = 1
