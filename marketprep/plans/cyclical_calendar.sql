-- with: trading_dates
SELECT date,
  sin(2 * pi() * (isodow(date) - 1) / 7) + 0.0 AS day_of_week_sin, cos(2 * pi() * (isodow(date) - 1) / 7) + 0.0 AS day_of_week_cos,
  sin(2 * pi() * month(date) / 12) + 0.0 AS month_sin, cos(2 * pi() * month(date) / 12) + 0.0 AS month_cos,
  sin(2 * pi() * weekofyear(date) / 52) + 0.0 AS week_of_year_sin, cos(2 * pi() * weekofyear(date) / 52) + 0.0 AS week_of_year_cos,
  sin(2 * pi() * day(date) / 31) + 0.0 AS day_of_month_sin, cos(2 * pi() * day(date) / 31) + 0.0 AS day_of_month_cos
FROM trading_dates
