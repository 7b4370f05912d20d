-- Estimate what yesterday's sentiment adds to today's return beyond the move of the other markets.
WITH beside_peers AS (
    SELECT study, own.market, obs_date, own.daily_return AS y, avg(peer.daily_return) AS m
    FROM return_days AS own JOIN return_days AS peer USING (study, obs_date)
    WHERE peer.market != own.market
    GROUP BY ALL
), moments AS (
    SELECT study, feed, market, count(*) AS n_days,
           least(max(y) - min(y), max(s) - min(s), max(m) - min(m)) >= 1e-9 AS all_vary,
           avg(y) AS mean_y, avg(s) AS mean_s, avg(m) AS mean_m,
           stddev_pop(y) AS spread_y, stddev_pop(s) AS spread_s, stddev_pop(m) AS spread_m,
           corr(s, y) AS r_sy, corr(m, y) AS r_my, corr(s, m) AS r_sm
    FROM (SELECT study, feed, market, obs_date + 1 AS obs_date, sentiment AS s FROM sentiment_days)
    JOIN beside_peers USING (study, market, obs_date)
    GROUP BY ALL
), standardised AS (
    SELECT *, if(all_vary AND abs(r_sm) <= 0.9999, 1 - r_sm * r_sm, NULL) AS independence,
           (r_sy - r_sm * r_my) / independence AS beta_s, (r_my - r_sm * r_sy) / independence AS beta_m,
           beta_s * spread_y / spread_s AS sentiment_slope, beta_m * spread_y / spread_m AS peer_slope
    FROM moments
)
SELECT study, feed, market, n_days, mean_y - sentiment_slope * mean_s - peer_slope * mean_m AS intercept,
       sentiment_slope, peer_slope, beta_s * r_sy + beta_m * r_my AS r2
FROM standardised
WHERE n_days >= 30
