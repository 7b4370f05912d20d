-- Report the missing, repeated and stray days of every sentiment series.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY study, feed, market, obs_date) AS copies,
           obs_date BETWEEN DATE '2019-03-01' AND DATE '2023-03-01' AS is_inside
    FROM daily_sentiment
    WHERE kind = 'daily'
), delivered AS (
    SELECT study, feed, market, count(*) AS n_rows, count(*) - count(obs_date) AS n_undated,
           count(*) FILTER (NOT is_inside) AS n_outside,
           count(DISTINCT obs_date) FILTER (is_inside AND copies > 1) AS n_repeated_days
    FROM counted
    GROUP BY ALL
), runs AS (
    SELECT study, feed, market, run, count(*) - count(sentiment) AS n_missing
    FROM (
        SELECT *, count(sentiment) OVER (PARTITION BY study, feed, market ORDER BY obs_date) AS run
        FROM aligned_sentiment
    )
    GROUP BY ALL
)
SELECT delivered.*, sum(n_missing)::BIGINT AS n_missing_days, max(n_missing) AS longest_gap,
       sum(n_missing) = 1462 AS unfillable
FROM delivered JOIN runs USING (study, feed, market)
GROUP BY ALL
