-- Group the appearances of a title into `waves` that end after a quiet spell.
WITH moments AS (
    SELECT topic, title, seen, count(*) AS n,
           seen > lag(seen) OVER (PARTITION BY topic, title ORDER BY seen) + INTERVAL 6 HOURS AS follows_silence
    FROM topic_articles
    WHERE seen IS NOT NULL AND title NOT IN (FROM missing_tokens)
    GROUP BY topic, title, seen
), numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY topic, title ORDER BY seen) AS wave FROM moments
)
SELECT topic, title, min(seen) AS first_seen, max(seen) AS last_seen, sum(n)::BIGINT AS n_articles
FROM numbered
GROUP BY topic, title, wave
