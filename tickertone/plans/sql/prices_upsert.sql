-- Keep one current row for each market and day in the table `prices`, as revised downloads arrive.
SELECT * EXCLUDE (quote_unit, is_readable)
FROM typed_quotes
WHERE is_readable AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market, trade_date
    ORDER BY loaded_at DESC, close_price DESC, open_price DESC, high_price DESC, low_price DESC
) = 1
