SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS date_day, year(d) AS year, quarter(d) AS quarter,
    month(d) AS month, monthname(d) AS month_name, day(d) AS day, strftime(d, '%U')::BIGINT AS week_of_year,
    dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend,
    make_date(year(d), month(d), 1) AS month_start_date, d - dayofweek(d)::INT AS week_start_date,
    make_date(year(d), 3 * quarter(d) - 2, 1) AS quarter_start_date, make_date(year(d), 1, 1) AS year_start_date
FROM (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2020-12-31', INTERVAL 1 DAY))::DATE AS d)
