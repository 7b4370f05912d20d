-- Export short posts as CSV files by feed and topic, and return what the next stage reads from them.
SELECT lower(split_part(regexp_replace(file_name, '\.csv$', ''), '_', 1)) AS feed,
       split_part(regexp_replace(file_name, '\.csv$', ''), '_', 2) AS topic,
       post_id,
       if(tweet IN (FROM missing_tokens), NULL, tweet) AS tweet,
       if(posted IN (FROM missing_tokens), NULL, posted) AS posted,
       if(link IN (FROM missing_tokens), NULL, link) AS link
FROM micro_posts
