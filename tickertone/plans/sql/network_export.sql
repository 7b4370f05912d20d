-- Write `edges` (from, to, Importance) and `nodes` (name, id) for a graph viewer; returns the edges.
SELECT market_a AS from_market, market_b AS to_market, abs(importance) AS importance
FROM market_links
WHERE market_a IS NOT NULL AND market_b IS NOT NULL
