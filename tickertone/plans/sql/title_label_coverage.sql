-- Match judged titles with the articles, to find titles without a verdict and verdicts without use.
SELECT title, coalesce(published, 0) AS n_articles, coalesce(judged, 0) AS n_labels,
       CASE WHEN judged IS NULL THEN 'unlabelled' WHEN published IS NULL THEN 'unused' ELSE 'both' END AS status
FROM (SELECT title, count(*) AS published FROM articles GROUP BY title)
FULL JOIN (SELECT title, count(*) AS judged FROM title_labels GROUP BY title) USING (title)
WHERE title IS NOT NULL
