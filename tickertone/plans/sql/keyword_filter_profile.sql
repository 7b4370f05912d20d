-- Show how many distinct rows each feed and topic has before and after the keyword filter.
SELECT feed, topic,
       (SELECT count(*) FROM filter_keywords WHERE file_name = topic || '.txt') AS n_keywords,
       n_before, coalesce(n_after, 0) AS n_after
FROM (SELECT feed, topic, count(*) AS n_before FROM unfiltered_news GROUP BY ALL)
LEFT JOIN (SELECT feed, topic, count(*) AS n_after FROM news_prepare GROUP BY ALL) USING (feed, topic)
