-- List the raw news files with feed, topic and size, and whether they can be prepared and are filtered.
SELECT table_name, file_name, feed, topic, count(*) AS n_rows,
       CASE WHEN feed = table_feed THEN 'ok'
            WHEN feed IN ('gdelt', 'googlenews', 'reddit', 'twitter') THEN 'wrong_layout'
            ELSE 'unsupported_feed' END AS status,
       topic || '.txt' IN (SELECT file_name FROM filter_keywords) AS has_keywords
FROM raw_news
GROUP BY table_name, table_feed, file_name, feed, topic
