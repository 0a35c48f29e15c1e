-- with: indicator_bars
SELECT date AS "Date", open AS "Open", high AS "High", low AS "Low", close AS "Close", volume AS "Volume",
  indicator AS "Indicator", ticker AS "Ticker"
FROM indicator_bars
