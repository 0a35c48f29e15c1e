-- with: curated_ticker_news
SELECT ticker, headlines, headlines / sum(headlines) OVER () AS share,
  CAST(row_number() OVER (ORDER BY headlines DESC, ticker) AS INTEGER) AS rank
FROM (SELECT ticker, count(*) AS headlines FROM curated_ticker_news GROUP BY ticker) t
