-- Count each topic's articles by half hour in `counts`, flagging those that reach the request limit.
SELECT topic, time_bucket(INTERVAL 30 MINUTES, seen) AS interval_from,
       count(*) AS n_articles, count(*) >= 250 AS saturated
FROM topic_articles
WHERE seen IS NOT NULL
GROUP BY ALL
