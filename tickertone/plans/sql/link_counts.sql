-- Rank markets by their outgoing and by their incoming links.
WITH counts AS (
    SELECT 'out' AS direction, market_a AS market, count(market_b) AS n_links, count(importance) AS n_weighted
    FROM market_links
    GROUP BY market_a
    UNION ALL SELECT 'in', market_b, count(market_a), count(importance) FROM market_links GROUP BY market_b
)
SELECT *, row_number() OVER (PARTITION BY direction ORDER BY n_links DESC, market) AS place
FROM counts
WHERE market IS NOT NULL
