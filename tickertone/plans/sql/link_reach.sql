-- Find every market that each major market reaches along directed links, and in how many steps.
WITH RECURSIVE reached(origin, market, hops) USING KEY (origin, market) AS (
    SELECT market, market, 0 FROM major_markets
    UNION ALL
    SELECT DISTINCT frontier.origin, to_market, frontier.hops + 1
    FROM reached AS frontier
    JOIN network_export ON from_market = frontier.market
    ANTI JOIN recurring.reached AS known ON known.origin = frontier.origin AND known.market = to_market
)
SELECT * FROM reached
