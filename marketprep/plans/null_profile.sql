-- with: split_returns
SELECT column_name, nulls, rows, CASE WHEN rows > 0 THEN 100.0 * nulls / rows END AS null_pct
FROM (
  SELECT 'open' AS column_name, count(*) FILTER (WHERE open IS NULL OR NOT isfinite(CAST(open AS DOUBLE))) AS nulls,
    count(*) AS rows FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'high' AS column_name, count(*) FILTER (WHERE high IS NULL OR NOT isfinite(CAST(high AS DOUBLE))) AS nulls,
    count(*) AS rows FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'low' AS column_name, count(*) FILTER (WHERE low IS NULL OR NOT isfinite(CAST(low AS DOUBLE))) AS nulls,
    count(*) AS rows FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'close' AS column_name, count(*) FILTER (WHERE close IS NULL OR NOT isfinite(CAST(close AS DOUBLE))) AS nulls,
    count(*) AS rows FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'volume' AS column_name, count(*) FILTER (WHERE volume IS NULL OR NOT isfinite(CAST(volume AS DOUBLE))) AS nulls,
    count(*) AS rows FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'daily_return' AS column_name, count(*) FILTER (WHERE daily_return IS NULL OR NOT isfinite(CAST(daily_return AS DOUBLE))) AS nulls,
    count(*) AS rows FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'log_return' AS column_name, count(*) FILTER (WHERE log_return IS NULL OR NOT isfinite(CAST(log_return AS DOUBLE))) AS nulls,
    count(*) AS rows FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'gap' AS column_name, count(*) FILTER (WHERE gap IS NULL OR NOT isfinite(CAST(gap AS DOUBLE))) AS nulls,
    count(*) AS rows FROM split_returns WHERE split = 'train'
  UNION ALL
  SELECT 'volume_change' AS column_name, count(*) FILTER (WHERE volume_change IS NULL OR NOT isfinite(CAST(volume_change AS DOUBLE))) AS nulls,
    count(*) AS rows FROM split_returns WHERE split = 'train'
) p
