-- with: stock_bars
SELECT CAST(row_number() OVER (ORDER BY date NULLS FIRST, company NULLS FIRST, ticker NULLS FIRST, open NULLS FIRST,
  high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST) AS INTEGER) AS rank,
  date, open, high, low, close, volume, company, ticker
FROM stock_bars
ORDER BY rank
LIMIT 10
