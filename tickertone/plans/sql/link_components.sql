-- Split the network into groups that have no link between them.
WITH RECURSIVE edges AS (
    SELECT DISTINCT unnest([from_market, to_market]) AS one, unnest([to_market, from_market]) AS other
    FROM network_export
), least_known(market, component) USING KEY (market) AS (
    SELECT DISTINCT one, one FROM edges
    UNION ALL
    SELECT other, min(changed.component)
    FROM least_known AS changed
    JOIN edges ON one = changed.market
    JOIN recurring.least_known AS known ON known.market = other AND changed.component < known.component
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component) AS n_markets FROM least_known
