-- Put every sentiment series on the calendar, smooth it over three days and fill its gaps.
WITH averaged AS (
    SELECT *, avg(sentiment) OVER (PARTITION BY study, feed, market ORDER BY obs_date ROWS 2 PRECEDING) AS smoothed
    FROM aligned_sentiment
)
SELECT *,
       coalesce(last_value(smoothed IGNORE NULLS) OVER (PARTITION BY study, feed, market ORDER BY obs_date DESC),
                last_value(smoothed IGNORE NULLS) OVER (PARTITION BY study, feed, market ORDER BY obs_date)) AS filled
FROM averaged
