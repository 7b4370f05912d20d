-- Lay each market's return and the sentiment of the four feeds side by side, one row for each day.
WITH feeds AS (
    SELECT study, market, obs_date,
           max(sentiment) FILTER (feed = 'gdelt') AS gdelt_sentiment,
           max(sentiment) FILTER (feed = 'googlenews') AS googlenews_sentiment,
           max(sentiment) FILTER (feed = 'reddit') AS reddit_sentiment,
           max(sentiment) FILTER (feed = 'twitter') AS twitter_sentiment
    FROM sentiment_days
    WHERE feed IN ('gdelt', 'googlenews', 'reddit', 'twitter')
    GROUP BY ALL
)
SELECT * FROM return_days FULL JOIN feeds USING (study, market, obs_date)
