SELECT order_id, order_estimated_delivery_date AS raw_order_estimated_delivery_date,
       $date(order_estimated_delivery_date) AS order_estimated_delivery_date
FROM raw_orders
