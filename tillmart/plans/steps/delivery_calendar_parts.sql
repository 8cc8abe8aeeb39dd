SELECT order_id, year(t)::SMALLINT AS year, quarter(t)::SMALLINT AS quarter, month(t)::SMALLINT AS month,
       monthname(t) AS month_name, day(t)::SMALLINT AS day, isodow(t)::SMALLINT AS day_of_week,
       dayname(t) AS day_name, isodow(t) > 5 AS is_weekend
FROM (SELECT order_id, order_delivered_customer_date AS t FROM silver_orders)
