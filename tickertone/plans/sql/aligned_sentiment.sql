-- Every sentiment series on every calendar day.
SELECT study, feed, market, obs_date, sentiment
FROM (FROM (SELECT DISTINCT study, feed, market FROM daily_sentiment WHERE kind = 'daily'), (FROM calendar_days))
LEFT JOIN sentiment_days USING (study, feed, market, obs_date)
