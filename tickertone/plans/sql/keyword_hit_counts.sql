-- Show which keyword lines let article titles through and which add nothing, for tuning the lists.
WITH hits AS (
    SELECT file_name, line_no, count(*) OVER (PARTITION BY file_name, title) AS n_lines
    FROM (SELECT DISTINCT topic || '.txt' AS file_name, title FROM topic_articles)
    JOIN trimmed_keywords USING (file_name)
    WHERE try(regexp_matches(title, keyword, 'i'))
)
SELECT file_name, line_no, keyword, count(n_lines) AS n_titles, count(*) FILTER (n_lines = 1) AS n_only
FROM trimmed_keywords LEFT JOIN hits USING (file_name, line_no)
GROUP BY ALL
