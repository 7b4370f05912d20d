-- Count the missing values in each column of the two prepared outputs.
WITH cells AS (
    SELECT feed, topic, 'full' AS output_name, 'title' AS column_name, title AS cell FROM news_prepare
    UNION ALL SELECT feed, topic, 'full', 'news_date', news_date FROM news_prepare
    UNION ALL SELECT feed, topic, 'full', 'link', link FROM news_prepare
    UNION ALL SELECT feed, topic, 'titles', 'title', title FROM news_distinct_titles
)
SELECT feed, topic, output_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null
FROM cells
GROUP BY ALL
