-- with: trading_dates
WITH fixed AS (
  SELECT date,
    ((month(d0) = 1 AND day(d0) = 1) OR (month(d0) = 6 AND day(d0) = 19 AND year(d0) >= 2021)
      OR (month(d0) = 7 AND day(d0) = 4) OR (month(d0) = 11 AND day(d0) = 11)
      OR (month(d0) = 12 AND day(d0) = 25)) AS on_day,
    ((month(d1) = 1 AND day(d1) = 1) OR (month(d1) = 6 AND day(d1) = 19 AND year(d1) >= 2021)
      OR (month(d1) = 7 AND day(d1) = 4) OR (month(d1) = 11 AND day(d1) = 11)
      OR (month(d1) = 12 AND day(d1) = 25)) AS tomorrow,
    ((month(dm) = 1 AND day(dm) = 1) OR (month(dm) = 6 AND day(dm) = 19 AND year(dm) >= 2021)
      OR (month(dm) = 7 AND day(dm) = 4) OR (month(dm) = 11 AND day(dm) = 11)
      OR (month(dm) = 12 AND day(dm) = 25)) AS yesterday
  FROM (SELECT date, date AS d0, CAST(date + INTERVAL 1 DAY AS DATE) AS d1, CAST(date - INTERVAL 1 DAY AS DATE) AS dm
        FROM trading_dates) t
)
SELECT date, CAST(CASE WHEN on_day
  OR (isodow(date) = 5 AND tomorrow) OR (isodow(date) = 1 AND yesterday)
  OR (month(date) IN (1, 2) AND isodow(date) = 1 AND day(date) BETWEEN 15 AND 21)
  OR (month(date) = 5 AND isodow(date) = 1 AND day(date) >= 25)
  OR (month(date) = 9 AND isodow(date) = 1 AND day(date) <= 7)
  OR (month(date) = 10 AND isodow(date) = 1 AND day(date) BETWEEN 8 AND 14)
  OR (month(date) = 11 AND isodow(date) = 4 AND day(date) BETWEEN 22 AND 28)
  THEN 1 ELSE 0 END AS INTEGER) AS is_holiday
FROM fixed
