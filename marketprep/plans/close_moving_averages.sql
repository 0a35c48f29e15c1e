-- with: ordered_stock_bars
SELECT ticker, date, close, ma7 AS close_ma_7, ma14 AS close_ma_14, ma30 AS close_ma_30,
  CASE WHEN ma7 + 0.00000001 <> 0 THEN close / (ma7 + 0.00000001) END AS close_ma_ratio_7,
  CASE WHEN ma14 + 0.00000001 <> 0 THEN close / (ma14 + 0.00000001) END AS close_ma_ratio_14,
  CASE WHEN ma30 + 0.00000001 <> 0 THEN close / (ma30 + 0.00000001) END AS close_ma_ratio_30
FROM (
  SELECT ticker, date, close,
    CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS ma7,
    CASE WHEN count(close) OVER w14 = 14 THEN avg(close) OVER w14 END AS ma14,
    CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma30
  FROM ordered_stock_bars
  WINDOW w7 AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w14 AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
         w30 AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
) t
