-- Compare each publisher's tone with that of others who wrote on the same topic on the same day.
WITH items AS (
    SELECT DISTINCT topic, seen::DATE AS day, site, title, sentiment
    FROM topic_articles JOIN title_sentiment USING (title)
), compared AS (
    SELECT item.*, avg(peer.sentiment) AS peers
    FROM items AS item
    JOIN items AS peer ON peer.topic = item.topic AND peer.day = item.day AND peer.site != item.site
    GROUP BY ALL
)
SELECT site, count(*) AS n_items, avg(sentiment) AS sentiment, avg(peers) AS peer_sentiment
FROM compared
GROUP BY site
