-- The mean daily sentiment of each series on the calendar days that have one.
SELECT study, feed, market, obs_date, avg(sentiment) AS sentiment
FROM daily_sentiment JOIN calendar_days USING (obs_date)
WHERE kind = 'daily' AND sentiment IS NOT NULL
GROUP BY ALL
