-- with: stock_bars
SELECT date AS "Date", open AS "Open", high AS "High", low AS "Low", close AS "Close", volume AS "Volume",
  company AS "Company", ticker AS "Ticker"
FROM stock_bars
