-- Bring four feeds into one layout, drop repeats, and keep the titles that match the topic's keywords.
SELECT * FROM unfiltered_news WHERE topic || '.txt' NOT IN (SELECT file_name FROM filter_keywords)
UNION
SELECT news.*
FROM unfiltered_news AS news JOIN trimmed_keywords ON file_name = topic || '.txt'
WHERE try(regexp_matches(title, keyword, 'i'))
