-- with: split_returns
WITH stats AS (SELECT
  quantile_cont(open, 0.25) AS open_q1, quantile_cont(open, 0.5) AS open_med, quantile_cont(open, 0.75) AS open_q3, count(open) AS open_n,
  quantile_cont(high, 0.25) AS high_q1, quantile_cont(high, 0.5) AS high_med, quantile_cont(high, 0.75) AS high_q3, count(high) AS high_n,
  quantile_cont(low, 0.25) AS low_q1, quantile_cont(low, 0.5) AS low_med, quantile_cont(low, 0.75) AS low_q3, count(low) AS low_n,
  quantile_cont(close, 0.25) AS close_q1, quantile_cont(close, 0.5) AS close_med, quantile_cont(close, 0.75) AS close_q3, count(close) AS close_n,
  quantile_cont(volume, 0.25) AS volume_q1, quantile_cont(volume, 0.5) AS volume_med, quantile_cont(volume, 0.75) AS volume_q3, count(volume) AS volume_n
  FROM split_returns WHERE split = 'train')
SELECT r.ticker, r.date, r.split,
  (CAST(r.open AS DOUBLE) - open_med) / CASE WHEN open_q3 = open_q1 THEN 1 ELSE open_q3 - open_q1 END AS open,
  (CAST(r.high AS DOUBLE) - high_med) / CASE WHEN high_q3 = high_q1 THEN 1 ELSE high_q3 - high_q1 END AS high,
  (CAST(r.low AS DOUBLE) - low_med) / CASE WHEN low_q3 = low_q1 THEN 1 ELSE low_q3 - low_q1 END AS low,
  (CAST(r.close AS DOUBLE) - close_med) / CASE WHEN close_q3 = close_q1 THEN 1 ELSE close_q3 - close_q1 END AS close,
  (CAST(r.volume AS DOUBLE) - volume_med) / CASE WHEN volume_q3 = volume_q1 THEN 1 ELSE volume_q3 - volume_q1 END AS volume
FROM split_returns r, stats
