-- with: stock_returns
SELECT b.ticker, b.date, b.close,
  l1.daily_return AS return_lag_1d, l2.daily_return AS return_lag_2d, l3.daily_return AS return_lag_3d,
  l5.daily_return AS return_lag_5d, l10.daily_return AS return_lag_10d
FROM stock_returns b
LEFT JOIN stock_returns l1 ON l1.ticker = b.ticker AND l1.pos = b.pos - 1
LEFT JOIN stock_returns l2 ON l2.ticker = b.ticker AND l2.pos = b.pos - 2
LEFT JOIN stock_returns l3 ON l3.ticker = b.ticker AND l3.pos = b.pos - 3
LEFT JOIN stock_returns l5 ON l5.ticker = b.ticker AND l5.pos = b.pos - 5
LEFT JOIN stock_returns l10 ON l10.ticker = b.ticker AND l10.pos = b.pos - 10
