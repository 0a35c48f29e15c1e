-- with: stock_returns
SELECT ticker, date, close,
  CASE WHEN count(daily_return) OVER w7 = 7 THEN stddev_samp(daily_return) OVER w7 END AS volatility_7d,
  CASE WHEN count(daily_return) OVER w14 = 14 THEN stddev_samp(daily_return) OVER w14 END AS volatility_14d,
  CASE WHEN count(daily_return) OVER w30 = 30 THEN stddev_samp(daily_return) OVER w30 END AS volatility_30d
FROM stock_returns
WINDOW w7 AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w30 AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
