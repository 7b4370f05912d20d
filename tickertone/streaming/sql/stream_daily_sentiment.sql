-- Keep each topic's sentiment in `daily` current. A late article can move its title to an earlier day.
SELECT topic, news_date, count(*) AS n_titles, avg(sentiment) AS sentiment FROM first_article_titles GROUP BY ALL
