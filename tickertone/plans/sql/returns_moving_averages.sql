-- Compute four simple and two exponential averages of each lagged return series, delayed once more.
WITH history AS (
    SELECT today.study, today.market, today.obs_date, earlier.lagged_return AS x,
           today.obs_date - 14 - earlier.obs_date AS age
    FROM returns_lagged_frame AS today
    LEFT JOIN returns_lagged_frame AS earlier
           ON earlier.study = today.study AND earlier.market = today.market
          AND earlier.obs_date <= today.obs_date - 14
)
SELECT study, market, obs_date,
       if(count(x) FILTER (age < 10) = 10, avg(x) FILTER (age < 10), NULL) AS sma_10,
       if(count(x) FILTER (age < 20) = 20, avg(x) FILTER (age < 20), NULL) AS sma_20,
       if(count(x) FILTER (age < 30) = 30, avg(x) FILTER (age < 30), NULL) AS sma_30,
       if(count(x) FILTER (age < 50) = 50, avg(x) FILTER (age < 50), NULL) AS sma_50,
       if(min(x) = max(x), min(x), weighted_avg(x, pow(20 / 21, age))) AS ema_20,
       if(min(x) = max(x), min(x), weighted_avg(x, pow(50 / 51, age))) AS ema_50
FROM history
GROUP BY ALL
