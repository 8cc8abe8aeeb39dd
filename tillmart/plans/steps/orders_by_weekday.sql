SELECT isodow(purchase_date)::SMALLINT AS day_of_week, dayname(purchase_date) AS day_name, count(*) AS orders
FROM order_terms WHERE purchase_date IS NOT NULL GROUP BY ALL
