-- with: split_returns
WITH stats AS (SELECT
  avg(daily_return) AS daily_return_mean, stddev_pop(daily_return) AS daily_return_sd, count(daily_return) AS daily_return_n,
  avg(log_return) AS log_return_mean, stddev_pop(log_return) AS log_return_sd, count(log_return) AS log_return_n,
  avg(gap) AS gap_mean, stddev_pop(gap) AS gap_sd, count(gap) AS gap_n
  FROM split_returns WHERE split = 'train')
SELECT r.ticker, r.date, r.split,
  (daily_return - daily_return_mean) / CASE WHEN daily_return_sd = 0 THEN 1 ELSE daily_return_sd END AS daily_return,
  (log_return - log_return_mean) / CASE WHEN log_return_sd = 0 THEN 1 ELSE log_return_sd END AS log_return,
  (gap - gap_mean) / CASE WHEN gap_sd = 0 THEN 1 ELSE gap_sd END AS gap
FROM split_returns r, stats
