-- Each hit with the longest interval around it that has under 250 hits or cannot be halved again.
WITH placed AS (
    SELECT english_hits.*, depth::INTEGER AS depth,
           least(date_diff('second', TIMESTAMP '2019-03-01', seen_at) * (1 << depth) // (1461 * 86400),
                 (1 << depth) - 1)::INTEGER AS interval_no
    FROM english_hits, range(17) AS depths(depth)
    WHERE seen_at <= TIMESTAMP '2023-03-01'
), fitting AS (
    SELECT * FROM placed QUALIFY count(*) OVER (PARTITION BY topic, depth, interval_no) < 250 OR depth = 16
)
SELECT * FROM fitting QUALIFY depth = min(depth) OVER (PARTITION BY topic, seen_at, link, title)
