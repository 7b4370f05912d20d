-- Collect each topic's earliest articles of a day, one request's worth, for every day that a step hits.
SELECT topic, seen_at::DATE AS news_date,
       row_number() OVER (PARTITION BY topic, seen_at::DATE ORDER BY seen_at, link, title)::INTEGER AS place,
       seen_at, link, title
FROM english_hits
QUALIFY place <= 250
