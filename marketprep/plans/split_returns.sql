-- with: stock_returns, stock_cutoff
SELECT r.*, CASE WHEN r.date <= c.cutoff THEN 'train' ELSE 'test' END AS split
FROM stock_returns r, stock_cutoff c
WHERE r.date IS NOT NULL
