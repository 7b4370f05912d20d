-- List the network's nodes with their neighbours and link weight in each direction.
SELECT market, market AS node_id, market IN (FROM major_markets) AS is_major,
       (SELECT count(DISTINCT to_market) FROM network_export WHERE from_market = market) AS n_targets,
       (SELECT count(DISTINCT from_market) FROM network_export WHERE to_market = market) AS n_origins,
       (SELECT coalesce(sum(importance), 0) FROM network_export WHERE from_market = market) AS out_weight,
       (SELECT coalesce(sum(importance), 0) FROM network_export WHERE to_market = market) AS in_weight
FROM (SELECT market FROM major_markets UNION SELECT unnest([from_market, to_market]) FROM network_export)
