-- Append to `shares` the forum posts that link to an article soon after it was seen.
SELECT DISTINCT post_id, link, seen AS seen_at, make_timestamp(created_utc * 1000000) AS created_at,
       created_utc - epoch(seen)::BIGINT AS delay_seconds
FROM forum_posts JOIN topic_articles ON url = link
WHERE link NOT IN (FROM missing_tokens) AND created_utc BETWEEN 0 AND 253402300799
  AND created_utc BETWEEN epoch(seen) AND epoch(seen) + 86400
