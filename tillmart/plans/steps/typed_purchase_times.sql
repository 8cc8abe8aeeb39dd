SELECT order_id, order_purchase_timestamp AS raw_order_purchase_timestamp,
       $time(order_purchase_timestamp) AS order_purchase_timestamp
FROM raw_orders
