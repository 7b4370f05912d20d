-- Put every sentiment series on the calendar as a named model feature, filled backwards.
SELECT study, feed, market, obs_date, feed || ' ' || market AS feature_name,
       last_value(sentiment IGNORE NULLS) OVER (PARTITION BY study, feed, market ORDER BY obs_date DESC) AS sentiment
FROM aligned_sentiment
WHERE NOT contains(market, 'Electricity')
