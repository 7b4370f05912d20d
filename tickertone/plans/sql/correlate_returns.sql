-- Correlate the returns of every two markets of a study over their common trading days.
WITH markets AS (
    SELECT DISTINCT study, market FROM daily_returns
), pairs AS (
    SELECT study, a.market AS market_a, b.market AS market_b
    FROM markets AS a JOIN markets AS b USING (study)
    WHERE a.market < b.market
), measured AS (
    SELECT study, a.market AS market_a, b.market AS market_b, count(*) AS n_common,
           CASE WHEN max(a.daily_return) - min(a.daily_return) >= 1e-9
                 AND max(b.daily_return) - min(b.daily_return) >= 1e-9
                THEN corr(a.daily_return, b.daily_return) END AS correlation
    FROM return_days AS a JOIN return_days AS b USING (study, obs_date)
    GROUP BY ALL
)
SELECT pairs.*, coalesce(n_common, 0) AS n_days, correlation
FROM pairs LEFT JOIN measured USING (study, market_a, market_b)
