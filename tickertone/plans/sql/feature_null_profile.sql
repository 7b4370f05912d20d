-- Count the missing values in every column of each study's model frame.
WITH cells AS (
    SELECT study, market, 'return' AS column_kind, market || ' Daily Return' AS column_name, obs_date,
           lagged_return AS cell
    FROM returns_lagged_frame
    UNION ALL SELECT study, market, 'sentiment', feature_name, obs_date, sentiment FROM sentiment_features
)
SELECT study, market, column_kind, column_name, count(*) - count(cell) AS n_null,
       min(obs_date) FILTER (cell IS NULL) AS first_null
FROM cells
GROUP BY ALL
