-- The articles with a readable time that each search finds, with all their columns.
WITH phrases AS (
    SELECT keywords, lang_code,
           CASE lang_code WHEN 'eng' THEN 'English' WHEN 'fra' THEN 'French'
                          WHEN 'deu' THEN 'German' WHEN 'spa' THEN 'Spanish' END AS lang,
           lower(array_to_string(regexp_extract_all(phrase, '[\p{L}\p{Nd}]+'), ' ')) AS wanted
    FROM (SELECT DISTINCT keywords, lang_code, unnest(string_split(keywords, ',')) AS phrase FROM search_responses)
), texts AS MATERIALIZED (
    SELECT *, ' ' || lower(array_to_string(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), ' ')) || ' ' AS words
    FROM topic_articles
    WHERE seen IS NOT NULL
)
SELECT DISTINCT keywords, lang_code, link, mobile_link, title, seen AS seen_at, image, site, lang, country
FROM texts JOIN phrases USING (lang)
WHERE wanted != '' AND contains(words, ' ' || wanted || ' ')
