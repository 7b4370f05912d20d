-- The bundled classifier's log odds and sentiment for every title.
WITH titles AS (
    SELECT title FROM raw_news UNION SELECT title FROM title_labels
), sums AS (
    SELECT title, sum(weight) AS total
    FROM (SELECT title, lower(unnest(regexp_extract_all(title, '\p{L}+'))) AS word FROM titles)
    JOIN word_weights USING (word)
    GROUP BY title
)
SELECT title, greatest(-10, least(10, coalesce(total, 0))) AS z, 1 / (1 + exp(-z)) AS sentiment
FROM titles LEFT JOIN sums USING (title)
