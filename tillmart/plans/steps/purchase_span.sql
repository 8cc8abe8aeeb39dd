SELECT coalesce(min(order_purchase_timestamp)::DATE, DATE '2016-01-01') AS first_day,
       coalesce(max(order_purchase_timestamp)::DATE, DATE '2019-12-31') AS last_day
FROM silver_orders
