-- Keep the latest moving averages of every return series in `averages` current.
WITH days AS (
    SELECT study, market, obs_date, avg(daily_return) AS x,
           row_number() OVER (PARTITION BY study, market ORDER BY obs_date DESC) AS place,
           max(obs_date) OVER (PARTITION BY study, market) - obs_date AS age
    FROM daily_returns
    WHERE obs_date IS NOT NULL AND daily_return IS NOT NULL
    GROUP BY study, market, obs_date
)
SELECT study, market, max(obs_date) AS last_date, count(*) AS n_days,
       if(count(*) >= 10, avg(x) FILTER (place <= 10), NULL) AS sma_10,
       if(count(*) >= 20, avg(x) FILTER (place <= 20), NULL) AS sma_20,
       if(count(*) >= 30, avg(x) FILTER (place <= 30), NULL) AS sma_30,
       if(count(*) >= 50, avg(x) FILTER (place <= 50), NULL) AS sma_50,
       weighted_avg(x, pow(20 / 21, age)) AS ema_20,
       weighted_avg(x, pow(50 / 51, age)) AS ema_50
FROM days
GROUP BY ALL
