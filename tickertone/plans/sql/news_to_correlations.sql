-- Go from raw news to the correlations between the topics of each study and feed.
WITH days AS (
    SELECT feed, topic, obs_date, sentiment
    FROM news_sentiment_by_day JOIN calendar_days ON news_date = strftime(obs_date, '%Y-%m-%d')
), averaged AS (
    SELECT *, avg(sentiment) OVER (PARTITION BY feed, topic ORDER BY obs_date ROWS 2 PRECEDING) AS smoothed
    FROM (FROM (SELECT DISTINCT feed, topic FROM days), (FROM calendar_days))
    LEFT JOIN days USING (feed, topic, obs_date)
), gapless AS (
    SELECT *,
           coalesce(last_value(smoothed IGNORE NULLS) OVER (PARTITION BY feed, topic ORDER BY obs_date DESC),
                    last_value(smoothed IGNORE NULLS) OVER (PARTITION BY feed, topic ORDER BY obs_date)) AS filled
    FROM averaged
), members AS (
    SELECT * FROM gapless JOIN (SELECT DISTINCT study, market AS topic FROM daily_returns) USING (topic)
)
SELECT study, feed, a.topic AS topic_a, b.topic AS topic_b,
       CASE WHEN max(a.filled) - min(a.filled) >= 1e-9
             AND max(b.filled) - min(b.filled) >= 1e-9
            THEN corr(a.filled, b.filled) END AS correlation
FROM members AS a JOIN members AS b USING (study, feed, obs_date)
WHERE a.topic < b.topic
GROUP BY ALL
