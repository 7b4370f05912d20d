-- Find the titles that ran on several sites, which daily sentiment counts only once.
SELECT title, count(DISTINCT site) AS n_sites, count(DISTINCT country) AS n_countries,
       min(seen) AS first_seen, max(seen) AS last_seen, first(site ORDER BY seen, site) AS first_site
FROM topic_articles
WHERE site IS NOT NULL AND seen IS NOT NULL AND title NOT IN (FROM missing_tokens)
GROUP BY title
HAVING n_sites >= 3
