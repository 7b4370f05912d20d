-- Collect each topic's articles by halving the range until every interval fits into one request.
SELECT * FROM hits_by_interval
QUALIFY row_number() OVER (PARTITION BY topic, depth, interval_no ORDER BY seen_at, link, title) <= 250
