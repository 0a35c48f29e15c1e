-- with: stock_bars
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date, open NULLS FIRST, high NULLS FIRST,
  low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST) AS pos
FROM stock_bars
