-- The mean return of each series on the calendar days that have one.
SELECT study, market, obs_date,
       if(min(daily_return) = max(daily_return), min(daily_return), avg(daily_return)) AS daily_return
FROM daily_returns JOIN calendar_days USING (obs_date)
WHERE daily_return IS NOT NULL
GROUP BY ALL
