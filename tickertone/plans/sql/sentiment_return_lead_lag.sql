-- Find out whether sentiment leads or follows returns. At a positive lag, sentiment comes first.
WITH shifted AS (
    SELECT study, feed, market, sentiment, shift::INTEGER AS lag_days, obs_date + shift::INTEGER AS obs_date
    FROM sentiment_days, range(-14, 15) AS shifts(shift)
)
SELECT study, feed, market, lag_days, count(*) AS n_days,
       CASE WHEN max(sentiment) - min(sentiment) >= 1e-9
             AND max(daily_return) - min(daily_return) >= 1e-9
            THEN corr(sentiment, daily_return) END AS correlation
FROM shifted JOIN return_days USING (study, market, obs_date)
GROUP BY ALL
