-- Give each market its number of strong sentiment correlations and its closest partner.
WITH ends AS (
    SELECT study, feed, unnest([market_a, market_b]) AS market, unnest([market_b, market_a]) AS other,
           correlation AS r, round(abs(correlation), 9) AS strength
    FROM correlate_sentiment
    WHERE correlation IS NOT NULL
)
SELECT study, feed, market,
       count(*) FILTER (strength >= 0.5) AS n_links, count(*) FILTER (strength >= 0.5 AND r < 0) AS n_negative,
       first(other ORDER BY strength DESC, other) AS partner, first(r ORDER BY strength DESC, other) AS correlation
FROM ends
GROUP BY ALL
