-- Merge the correlation networks of all feeds and of returns, and tell what each link rests on.
WITH news AS (
    SELECT study, market_a, market_b, count(*) AS n, avg(correlation) AS tone,
           count(*) FILTER (round(abs(correlation), 9) >= 0.5) AS n_strong
    FROM correlate_sentiment
    WHERE correlation IS NOT NULL
    GROUP BY ALL
), prices AS (
    SELECT study, market_a, market_b, correlation, round(abs(correlation), 9) >= 0.5 AS is_strong
    FROM correlate_returns
    WHERE correlation IS NOT NULL AND n_days >= 30
)
SELECT study, market_a, market_b, coalesce(n, 0) AS n_feeds, coalesce(n_strong, 0) AS n_strong_feeds,
       tone AS sentiment_correlation, correlation AS return_correlation,
       CASE WHEN n_strong > 0 AND is_strong THEN 'both' WHEN is_strong THEN 'prices' ELSE 'news' END AS support
FROM news FULL JOIN prices USING (study, market_a, market_b)
WHERE n_strong > 0 OR is_strong
