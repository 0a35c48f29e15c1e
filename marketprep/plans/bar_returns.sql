-- with: stock_returns
SELECT ticker, date, close, daily_return, log_return, gap, volume_change FROM stock_returns
