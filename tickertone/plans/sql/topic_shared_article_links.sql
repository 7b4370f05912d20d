-- Build a network of topics from the articles that were found under more than one of them.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS n_links
    FROM (SELECT DISTINCT topic, link FROM topic_articles WHERE link NOT IN (FROM missing_tokens))
)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_shared,
       count(*) / (a.n_links + b.n_links - count(*)) AS importance
FROM members AS a JOIN members AS b ON a.link = b.link AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.n_links, b.n_links
