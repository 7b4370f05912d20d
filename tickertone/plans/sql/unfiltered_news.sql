-- The prepared rows as they are before the keyword filter.
WITH cleaned AS (
    SELECT DISTINCT feed, topic,
           if(title IN (FROM missing_tokens), NULL, title) AS title,
           if(news_date IN (FROM missing_tokens), NULL, news_date) AS news_date,
           if(link IN (FROM missing_tokens), NULL, link) AS link
    FROM raw_news
    WHERE feed = table_feed
)
SELECT * FROM cleaned WHERE title IS NOT NULL OR feed IN ('googlenews', 'reddit')
