-- Report unreadable, incomplete, conflicting and impossible price rows for each market.
WITH downloaded AS (
    SELECT market, count(*) AS n_rows, count(*) FILTER (NOT is_readable) AS n_rejected FROM typed_quotes GROUP BY ALL
), clean AS (
    SELECT *, count(*) OVER (PARTITION BY market, trade_date) AS n_versions FROM prices_prepare
)
SELECT market, n_rows, n_rejected, count(n_versions) AS n_clean,
       count(n_versions) FILTER (
           trade_date IS NULL OR close_price + open_price + high_price + low_price IS NULL
       ) AS n_incomplete,
       count(*) FILTER (close_price <= 0 OR open_price <= 0 OR high_price <= 0 OR low_price <= 0) AS n_not_positive,
       count(*) FILTER (
           low_price > high_price OR close_price > high_price OR close_price < low_price
           OR open_price > high_price OR open_price < low_price
       ) AS n_out_of_range,
       count(DISTINCT trade_date) FILTER (n_versions > 1) AS n_conflict_days
FROM downloaded LEFT JOIN clean USING (market)
GROUP BY ALL
