-- The rows of the four news tables, with the feed that their table is for.
WITH stacked AS (
    SELECT 'articles' AS table_name, 'gdelt' AS table_feed, file_name, title,
           strftime(seen, '%Y-%m-%d') AS news_date, link
    FROM topic_articles
    UNION ALL SELECT 'headlines', 'googlenews', file_name, title, published, link FROM headlines
    UNION ALL SELECT 'micro_posts', 'twitter', file_name, tweet, posted, link FROM micro_posts
    UNION ALL
    SELECT 'forum_posts', 'reddit', file_name, title,
           CASE WHEN created_utc BETWEEN 0 AND 253402300799
                THEN strftime(make_timestamp(created_utc * 1000000), '%Y-%m-%d') END,
           url
    FROM forum_posts
)
SELECT *,
       lower(split_part(regexp_replace(file_name, '\.csv$', ''), '_', 1)) AS feed,
       split_part(regexp_replace(file_name, '\.csv$', ''), '_', 2) AS topic
FROM stacked
