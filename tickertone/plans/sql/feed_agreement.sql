-- Measure how far two feeds agree on the daily sentiment of the same market.
SELECT study, market, a.feed AS feed_a, b.feed AS feed_b, count(*) AS n_days,
       avg(abs(a.sentiment - b.sentiment)) AS mean_gap,
       CASE WHEN max(a.sentiment) - min(a.sentiment) >= 1e-9
             AND max(b.sentiment) - min(b.sentiment) >= 1e-9
            THEN corr(a.sentiment, b.sentiment) END AS correlation
FROM sentiment_days AS a JOIN sentiment_days AS b USING (study, market, obs_date)
WHERE a.feed < b.feed
GROUP BY ALL
