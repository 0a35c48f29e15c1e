-- with: split_returns
SELECT 'open' AS column_name, 'robust' AS method, count(open) AS n, quantile_cont(open, 0.25) AS q1,
    quantile_cont(open, 0.5) AS median, quantile_cont(open, 0.75) AS q3, CAST(NULL AS DOUBLE) AS mean,
    CAST(NULL AS DOUBLE) AS sd FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'high' AS column_name, 'robust' AS method, count(high) AS n, quantile_cont(high, 0.25) AS q1,
    quantile_cont(high, 0.5) AS median, quantile_cont(high, 0.75) AS q3, CAST(NULL AS DOUBLE) AS mean,
    CAST(NULL AS DOUBLE) AS sd FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'low' AS column_name, 'robust' AS method, count(low) AS n, quantile_cont(low, 0.25) AS q1,
    quantile_cont(low, 0.5) AS median, quantile_cont(low, 0.75) AS q3, CAST(NULL AS DOUBLE) AS mean,
    CAST(NULL AS DOUBLE) AS sd FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'close' AS column_name, 'robust' AS method, count(close) AS n, quantile_cont(close, 0.25) AS q1,
    quantile_cont(close, 0.5) AS median, quantile_cont(close, 0.75) AS q3, CAST(NULL AS DOUBLE) AS mean,
    CAST(NULL AS DOUBLE) AS sd FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'volume' AS column_name, 'robust' AS method, count(volume) AS n, quantile_cont(volume, 0.25) AS q1,
    quantile_cont(volume, 0.5) AS median, quantile_cont(volume, 0.75) AS q3, CAST(NULL AS DOUBLE) AS mean,
    CAST(NULL AS DOUBLE) AS sd FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'daily_return', 'standard', count(daily_return), NULL, NULL, NULL, avg(daily_return), stddev_pop(daily_return)
    FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'log_return', 'standard', count(log_return), NULL, NULL, NULL, avg(log_return), stddev_pop(log_return)
    FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'gap', 'standard', count(gap), NULL, NULL, NULL, avg(gap), stddev_pop(gap)
    FROM split_returns WHERE split = 'train'
