-- with: stock_bars, stock_cutoff
SELECT b.ticker, b.date, b.close, CASE WHEN b.date <= c.cutoff THEN 'train' ELSE 'test' END AS split
FROM stock_bars b, stock_cutoff c
WHERE b.date IS NOT NULL
