-- List the intervals of `harvest_adaptive`, with the articles that each holds and keeps.
SELECT topic, depth, interval_no,
       TIMESTAMP '2019-03-01' + to_seconds(interval_no::BIGINT * 1461 * 86400 // (1 << depth)) AS interval_from,
       TIMESTAMP '2019-03-01' + to_seconds((interval_no::BIGINT + 1) * 1461 * 86400 // (1 << depth)) AS interval_to,
       count(*) AS n_articles, least(count(*), 250) AS n_kept
FROM hits_by_interval
GROUP BY topic, depth, interval_no
