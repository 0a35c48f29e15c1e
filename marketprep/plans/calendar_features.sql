-- with: trading_dates
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
  CAST(weekofyear(date) AS INTEGER) AS week_number, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
  CAST(day(date) AS INTEGER) AS day_of_month,
  CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS is_month_end,
  CASE WHEN date = last_day(date) AND month(date) IN (3, 6, 9, 12) THEN 1 ELSE 0 END AS is_quarter_end,
  dayname(date) AS day_name, monthname(date) AS month_name
FROM trading_dates
