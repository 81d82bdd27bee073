SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
  CAST(weekofyear(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week,
  dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend,
  d IN (SELECT holiday_date FROM holidays WHERE calendar_code = 'XA') AS is_holiday,
  CAST(year(d) + CASE WHEN month(d) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
  CAST(((month(d) + 5) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
