-- with: stock_bars
SELECT ticker, date, close,
  CASE WHEN close <> 0 THEN (high - low) / close END AS price_range,
  CASE WHEN low + 0.00000001 <> 0 THEN high / (low + 0.00000001) END AS high_low_ratio,
  CASE WHEN open + 0.00000001 <> 0 THEN close / (open + 0.00000001) END AS close_open_ratio
FROM stock_bars
