-- with: trading_dates
SELECT date,
  CASE WHEN isodow(date) = 1 THEN 1 ELSE 0 END AS day_name_monday,
  CASE WHEN isodow(date) = 2 THEN 1 ELSE 0 END AS day_name_tuesday,
  CASE WHEN isodow(date) = 3 THEN 1 ELSE 0 END AS day_name_wednesday,
  CASE WHEN isodow(date) = 4 THEN 1 ELSE 0 END AS day_name_thursday,
  CASE WHEN isodow(date) = 5 THEN 1 ELSE 0 END AS day_name_friday,
  CASE WHEN month(date) = 1 THEN 1 ELSE 0 END AS month_name_january,
  CASE WHEN month(date) = 2 THEN 1 ELSE 0 END AS month_name_february,
  CASE WHEN month(date) = 3 THEN 1 ELSE 0 END AS month_name_march,
  CASE WHEN month(date) = 4 THEN 1 ELSE 0 END AS month_name_april,
  CASE WHEN month(date) = 5 THEN 1 ELSE 0 END AS month_name_may,
  CASE WHEN month(date) = 6 THEN 1 ELSE 0 END AS month_name_june,
  CASE WHEN month(date) = 7 THEN 1 ELSE 0 END AS month_name_july,
  CASE WHEN month(date) = 8 THEN 1 ELSE 0 END AS month_name_august,
  CASE WHEN month(date) = 9 THEN 1 ELSE 0 END AS month_name_september,
  CASE WHEN month(date) = 10 THEN 1 ELSE 0 END AS month_name_october,
  CASE WHEN month(date) = 11 THEN 1 ELSE 0 END AS month_name_november,
  CASE WHEN month(date) = 12 THEN 1 ELSE 0 END AS month_name_december,
  CASE WHEN quarter(date) = 1 THEN 1 ELSE 0 END AS quarter_1,
  CASE WHEN quarter(date) = 2 THEN 1 ELSE 0 END AS quarter_2,
  CASE WHEN quarter(date) = 3 THEN 1 ELSE 0 END AS quarter_3,
  CASE WHEN quarter(date) = 4 THEN 1 ELSE 0 END AS quarter_4
FROM trading_dates
