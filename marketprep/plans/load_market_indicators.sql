-- with: indicator_bars
SELECT date, open, high, low, close, volume, indicator, ticker FROM indicator_bars
