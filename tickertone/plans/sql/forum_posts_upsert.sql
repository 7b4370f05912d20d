-- Keep the latest version of every forum post, and when it was first fetched, in the table `posts`.
SELECT topic, post_id, title, url, votes, retrieved_at,
       min(retrieved_at) OVER (PARTITION BY topic, post_id) AS first_retrieved_at
FROM (SELECT *, split_part(regexp_replace(file_name, '\.csv$', ''), '_', 2) AS topic FROM forum_posts)
QUALIFY row_number() OVER (
    PARTITION BY topic, post_id ORDER BY retrieved_at DESC, votes DESC, title DESC, url DESC
) = 1
