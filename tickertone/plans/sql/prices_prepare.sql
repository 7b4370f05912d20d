-- Clean price files: real dates, numeric prices, no volume and no repeated rows.
SELECT DISTINCT * EXCLUDE (loaded_at, is_readable) FROM typed_quotes WHERE is_readable
