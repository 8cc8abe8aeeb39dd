SELECT order_id, order_purchase_timestamp,
       row_number() OVER (ORDER BY order_purchase_timestamp NULLS FIRST, order_id) AS sort_position
FROM silver_orders
