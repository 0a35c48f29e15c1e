-- with: stock_bars
SELECT source_column, level, lower(replace(source_column || '_' || level, ' ', '_')) AS output_column, count(*) AS rows
FROM (
  SELECT 'day_name' AS source_column, coalesce(dayname(date), 'unknown') AS level FROM stock_bars
  UNION ALL SELECT 'month_name', coalesce(monthname(date), 'unknown') FROM stock_bars
  UNION ALL SELECT 'quarter', coalesce(CAST(quarter(date) AS VARCHAR), 'unknown') FROM stock_bars
) t
GROUP BY source_column, level
