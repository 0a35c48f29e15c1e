-- with: curated_ticker_news
SELECT count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT source) AS sources, count(DISTINCT ticker) AS tickers
FROM curated_ticker_news
