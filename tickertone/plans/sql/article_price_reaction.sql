-- Attach to each article the change from its market's last close before it to the first close after.
WITH news AS (
    SELECT topic, link, min(seen)::DATE AS news_date
    FROM topic_articles
    WHERE seen IS NOT NULL AND link NOT IN (FROM missing_tokens)
    GROUP BY ALL
), closes AS (
    SELECT * FROM prices_upsert WHERE close_price IS NOT NULL
)
SELECT news.*, earlier.trade_date AS before_date, later.trade_date AS after_date,
       later.close_price / nullif(earlier.close_price, 0) - 1 AS reaction
FROM news
ASOF LEFT JOIN closes AS earlier ON earlier.market = topic AND news_date > earlier.trade_date
ASOF LEFT JOIN closes AS later ON later.market = topic AND news_date <= later.trade_date
