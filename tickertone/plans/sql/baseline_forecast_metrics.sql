-- Measure naive forecasts on the hold-out days, as the bar that trained models have to clear.
WITH forecasts AS (
    SELECT study, market, lagged_return AS actual,
           unnest(['zero', 'lag_14', 'ema_20']) AS baseline, unnest([0, earlier, ema_20]) AS f
    FROM (
        SELECT *, lag(lagged_return, 14) OVER (PARTITION BY study, market ORDER BY obs_date) AS earlier
        FROM returns_lagged_frame
    )
    JOIN returns_moving_averages USING (study, market, obs_date)
    WHERE obs_date >= DATE '2023-01-31'
)
SELECT study, market, baseline, count(a) AS n_days, avg(abs(a - f)) AS mae,
       avg(if(a = 0 AND f = 0, 0, 200 * abs(a - f) / (abs(a) + abs(f)))) AS smape,
       sqrt(avg((a - f) ** 2)) AS rmse,
       CASE WHEN count(a) < 2 THEN NULL
            WHEN count(DISTINCT a) = 1 THEN bool_and(a = f)::DOUBLE
            ELSE 1 - sum((a - f) ** 2) / (var_pop(a) * count(a)) END AS r2
FROM (SELECT *, if(f IS NULL, NULL, actual) AS a FROM forecasts)
GROUP BY ALL
