-- Write each market's target and feature row for every day to `matrix`, beside their `feature_names`.
WITH tones AS (
    SELECT study, obs_date, list(sentiment ORDER BY feed, market) AS tones FROM sentiment_features GROUP BY ALL
), beside_peers AS (
    SELECT own.*, list(peer.lagged_return ORDER BY peer.market) FILTER (peer.market != own.market) AS peers
    FROM returns_lagged_frame AS own JOIN returns_lagged_frame AS peer USING (study, obs_date)
    GROUP BY ALL
)
SELECT study, market, obs_date, obs_date >= DATE '2023-01-31' AS is_holdout, lagged_return AS target,
       coalesce(peers, []) || [ema_20, ema_50, sma_10, sma_20, sma_30, sma_50] || coalesce(tones, []) AS features
FROM beside_peers
JOIN returns_moving_averages USING (study, market, obs_date)
LEFT JOIN tones USING (study, obs_date)
