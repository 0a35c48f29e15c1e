-- with: ordered_stock_bars
SELECT ticker, date, volume, ma AS volume_ma_7,
  CASE WHEN ma + 1 <> 0 THEN volume / (ma + 1) END AS volume_ratio
FROM (
  SELECT ticker, date, volume,
    CASE WHEN count(volume) OVER w = 7 THEN avg(volume) OVER w END AS ma
  FROM ordered_stock_bars
  WINDOW w AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
) t
