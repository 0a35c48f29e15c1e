-- with: curated_ticker_news
SELECT date, headline, source, ticker, url FROM curated_ticker_news
