-- with: stock_cutoff
SELECT cutoff, n_dates, CAST(floor(n_dates * 0.85) AS BIGINT) + 1 AS train_dates,
  n_dates - CAST(floor(n_dates * 0.85) AS BIGINT) - 1 AS test_dates
FROM stock_cutoff
