-- Find the days on which a topic gets far more news than in the weeks before.
WITH days AS (
    SELECT topic, seen::DATE AS news_date, count(DISTINCT link) AS n_articles
    FROM topic_articles
    WHERE seen IS NOT NULL AND link NOT IN (FROM missing_tokens)
    GROUP BY ALL
)
SELECT today.*, coalesce(sum(earlier.n_articles), 0)::BIGINT AS n_previous
FROM days AS today
LEFT JOIN days AS earlier ON earlier.topic = today.topic AND today.news_date - earlier.news_date BETWEEN 1 AND 30
GROUP BY ALL
HAVING today.n_articles >= 10 AND 10 * today.n_articles > n_previous
