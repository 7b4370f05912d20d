-- Put every return series on the calendar, delay it by the lag and fill its gaps backwards.
SELECT study, market, obs_date,
       last_value(daily_return IGNORE NULLS) OVER (PARTITION BY study, market ORDER BY obs_date DESC) AS lagged_return
FROM (FROM (SELECT DISTINCT study, market FROM daily_returns), (FROM calendar_days))
LEFT JOIN (SELECT * REPLACE (obs_date + 14 AS obs_date) FROM return_days) USING (study, market, obs_date)
WHERE NOT contains(market, 'Electricity')
