-- with: trading_dates
SELECT date AS cutoff, n AS n_dates
FROM (SELECT date, row_number() OVER (ORDER BY date) - 1 AS k, count(*) OVER () AS n FROM trading_dates) d
WHERE k = CAST(floor(n * 0.85) AS BIGINT)
