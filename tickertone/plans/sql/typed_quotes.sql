-- Price rows with real dates and numbers, and whether all their text could be read.
WITH texts AS (
    SELECT market, loaded_at,
           if(trade_date IN (FROM missing_tokens), NULL, trade_date) AS day,
           if(quote_unit IN (FROM missing_tokens), NULL, quote_unit) AS quote_unit,
           [replace(price, ',', '') FOR price IN [
               if(close_price IN (FROM missing_tokens), NULL, close_price),
               if(open_price IN (FROM missing_tokens), NULL, open_price),
               if(high_price IN (FROM missing_tokens), NULL, high_price),
               if(low_price IN (FROM missing_tokens), NULL, low_price)
           ]] AS prices
    FROM price_quotes
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') AND day NOT LIKE '%0000'
                THEN try_strptime(day, '%m/%d/%Y')::DATE END AS trade_date,
           [CASE WHEN regexp_full_match(price, '-?\d+(\.\d+)?') THEN price::DOUBLE END FOR price IN prices] AS numbers
    FROM texts
)
SELECT market, trade_date,
       numbers[1] AS close_price, numbers[2] AS open_price, numbers[3] AS high_price, numbers[4] AS low_price,
       quote_unit, loaded_at,
       (day IS NULL) = (trade_date IS NULL) AND list_count(prices) = list_count(numbers) AS is_readable
FROM typed
