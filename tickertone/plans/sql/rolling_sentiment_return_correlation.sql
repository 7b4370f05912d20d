-- Track how the correlation between a market's sentiment and its returns changes over time.
SELECT study, feed, market, obs_date, count(*) OVER recent AS n_days,
       CASE WHEN n_days >= 10
             AND max(sentiment) OVER recent - min(sentiment) OVER recent >= 1e-9
             AND max(daily_return) OVER recent - min(daily_return) OVER recent >= 1e-9
            THEN corr(sentiment, daily_return) OVER recent END AS correlation
FROM sentiment_days JOIN return_days USING (study, market, obs_date)
WINDOW recent AS (PARTITION BY study, feed, market ORDER BY obs_date RANGE INTERVAL 89 DAYS PRECEDING)
