-- with: split_returns
WITH p AS (
  SELECT ticker, date, split, volume,
    row_number() OVER (PARTITION BY ticker, split ORDER BY date, open NULLS FIRST, high NULLS FIRST,
      low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST) AS pos
  FROM split_returns
), k AS (
  SELECT *,
    max(CASE WHEN volume IS NOT NULL THEN pos END) OVER (PARTITION BY ticker, split ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pa,
    min(CASE WHEN volume IS NOT NULL THEN pos END) OVER (PARTITION BY ticker, split ORDER BY pos
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pb
  FROM p
)
SELECT k.ticker, k.date, k.split,
  CASE WHEN k.volume IS NOT NULL THEN CAST(k.volume AS DOUBLE)
    WHEN k.pa IS NOT NULL AND k.pb IS NOT NULL
      THEN CAST(a.volume AS DOUBLE) + CAST(b.volume - a.volume AS DOUBLE) * (k.pos - k.pa) / (k.pb - k.pa)
    WHEN k.pb IS NOT NULL THEN CAST(b.volume AS DOUBLE)
    WHEN k.pa IS NOT NULL THEN CAST(a.volume AS DOUBLE) END AS volume_filled
FROM k
LEFT JOIN p a ON a.ticker = k.ticker AND a.split = k.split AND a.pos = k.pa
LEFT JOIN p b ON b.ticker = k.ticker AND b.split = k.split AND b.pos = k.pb
