-- with: ordered_stock_bars
SELECT b.*,
  CASE WHEN p.close <> 0 THEN b.close / p.close - 1 END AS daily_return,
  CASE WHEN p.close <> 0 AND b.close / p.close > 0 THEN ln(b.close / p.close) END AS log_return,
  CASE WHEN p.close <> 0 THEN (b.open - p.close) / p.close END AS gap,
  CASE WHEN p.volume <> 0 THEN b.volume / p.volume - 1 END AS volume_change
FROM ordered_stock_bars b LEFT JOIN ordered_stock_bars p ON p.ticker = b.ticker AND p.pos = b.pos - 1
