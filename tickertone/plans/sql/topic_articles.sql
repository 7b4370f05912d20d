-- Articles with their topic, and with their time as `seen` if it is readable.
SELECT *,
       split_part(regexp_replace(file_name, '\.csv$', ''), '_', 2) AS topic,
       CASE WHEN regexp_full_match(seen_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND seen_at >= '0001'
            THEN try_strptime(seen_at, '%Y-%m-%d %H:%M:%S') END AS seen
FROM articles
