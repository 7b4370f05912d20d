-- List the distinct prepared titles, which are the classifier's work, with the rows behind each.
SELECT feed, topic, title, count(*) AS n_rows FROM news_prepare GROUP BY ALL
