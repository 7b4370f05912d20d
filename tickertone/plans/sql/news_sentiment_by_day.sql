-- Turn prepared news into one daily series for each feed and topic; a title counts on its first day.
SELECT feed, topic, news_date, count(*) AS n_titles, avg(sentiment) AS sentiment
FROM news_sentiment_by_title
GROUP BY ALL
