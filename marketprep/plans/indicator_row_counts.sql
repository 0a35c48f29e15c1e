-- with: indicator_bars
SELECT max(indicator) AS indicator, ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM indicator_bars GROUP BY ticker
