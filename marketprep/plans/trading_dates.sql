-- with: stock_bars
SELECT DISTINCT date FROM stock_bars WHERE date IS NOT NULL
