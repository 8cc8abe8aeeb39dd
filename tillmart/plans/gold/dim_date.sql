SELECT strftime(date, '%Y%m%d')::INTEGER AS date_key, date,
       year(date)::SMALLINT AS year, quarter(date)::SMALLINT AS quarter,
       month(date)::SMALLINT AS month, monthname(date) AS month_name, day(date)::SMALLINT AS day,
       isodow(date)::SMALLINT AS day_of_week, dayname(date) AS day_name, isodow(date) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date FROM purchase_span)
