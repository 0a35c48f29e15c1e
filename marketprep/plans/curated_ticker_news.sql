SELECT CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS date, headline, publisher AS source,
  upper(regexp_replace(stock, '^[\s\x{1c}-\x{1f}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}\x{1680}]+|[\s\x{1c}-\x{1f}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}\x{1680}]+$', '', 'g')) AS ticker,
  url
FROM raw_ticker_news
WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') >= DATE '2018-01-01'
  AND upper(regexp_replace(stock, '^[\s\x{1c}-\x{1f}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}\x{1680}]+|[\s\x{1c}-\x{1f}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}\x{1680}]+$', '', 'g'))
      IN (SELECT ticker FROM companies)
