-- Rank the pairs of markets in each study and feed by the correlation of their smoothed daily sentiment.
WITH pairs AS (
    SELECT study, feed, a.market AS market_a, b.market AS market_b,
           CASE WHEN max(a.filled) - min(a.filled) >= 1e-9
                 AND max(b.filled) - min(b.filled) >= 1e-9
                THEN corr(a.filled, b.filled) END AS correlation
    FROM smooth_sentiment_series AS a JOIN smooth_sentiment_series AS b USING (study, feed, obs_date)
    WHERE a.market < b.market
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (
           PARTITION BY study, feed ORDER BY round(abs(correlation), 9) DESC, market_a, market_b
       ) AS place
FROM pairs
