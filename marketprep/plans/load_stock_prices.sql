-- with: stock_bars
SELECT date, open, high, low, close, volume, company, ticker FROM stock_bars
