-- Keep each market's last close and return in `latest` current as downloads and revisions arrive.
WITH closes AS (
    SELECT market, trade_date, first(close_price ORDER BY loaded_at DESC, close_price DESC) AS close_price
    FROM typed_quotes
    WHERE is_readable AND trade_date IS NOT NULL AND close_price IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(trade_date) OVER by_day AS previous_date,
       close_price / nullif(lag(close_price) OVER by_day, 0) - 1 AS daily_return
FROM closes
WINDOW by_day AS (PARTITION BY market ORDER BY trade_date)
QUALIFY lead(trade_date) OVER by_day IS NULL
