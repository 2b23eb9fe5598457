-- The calendar dimension.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
    CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS TINYINT) AS quarter,
    CAST(month(d) AS TINYINT) AS month, monthname(d) AS month_name,
    strftime(d, '%b') AS month_short,
    CAST(day(d) AS TINYINT) AS day, CAST(dayofweek(d) + 1 AS TINYINT) AS day_of_week,
    dayname(d) AS day_name, strftime(d, '%a') AS day_short,
    CAST(weekofyear(d) AS TINYINT) AS week_of_year,
    isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday,
    day(last_day(make_date(year(d), 2, 1))) = 29 AS is_leap_year,
    CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
    last_day(d) AS last_day_of_month,
    CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
    CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH AS DATE) - 1 AS last_day_of_quarter,
    CAST(date_trunc('year', d) AS DATE) AS first_day_of_year,
    CAST(date_trunc('year', d) + INTERVAL 1 YEAR AS DATE) - 1 AS last_day_of_year
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) AS days (d)
