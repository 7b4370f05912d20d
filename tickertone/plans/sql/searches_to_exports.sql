-- Run every saved search on business days and on month starts, one request's worth for each day.
SELECT topic, keywords, lang_code, schedule, seen_at::DATE AS news_date,
       row_number() OVER (PARTITION BY topic, keywords, lang_code, schedule, seen_at::DATE
                          ORDER BY seen_at, link, title, mobile_link, image, site, country)::INTEGER AS place,
       link, mobile_link, title, seen_at, image, site, lang, country
FROM (SELECT DISTINCT topic, keywords, lang_code FROM search_responses)
JOIN (SELECT *, 'business_days' AS schedule FROM found_articles WHERE isodow(seen_at) <= 5
      UNION ALL
      SELECT *, 'month_starts' FROM found_articles WHERE day(seen_at) = 1) USING (keywords, lang_code)
WHERE seen_at::DATE BETWEEN DATE '2019-03-01' AND DATE '2023-03-01'
QUALIFY place <= 250
