-- Summarise the sentiment of distinct titles by topic and month, topic and year, topic, and overall.
SELECT CASE grouping(topic, news_year, news_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'topic' ELSE 'total' END AS grain,
       topic, news_year, news_month,
       count(*) AS n_titles, count(*) FILTER (z > 0) AS n_positive, avg(sentiment) AS sentiment
FROM (
    SELECT *, year(news_date)::INTEGER AS news_year, month(news_date)::INTEGER AS news_month
    FROM first_article_titles
)
GROUP BY ROLLUP (topic, news_year, news_month)
HAVING count(*) > 0
