-- with: curated_ticker_news
SELECT date, ticker, source, headline, CAST(length(headline) AS INTEGER) AS headline_len,
  CASE WHEN date IS NOT NULL THEN count(*) OVER (PARTITION BY date) END AS daily_article_count
FROM curated_ticker_news
