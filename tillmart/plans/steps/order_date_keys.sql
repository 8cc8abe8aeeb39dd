SELECT order_id,
       strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS purchase_date_key,
       strftime(order_approved_at, '%Y%m%d')::INTEGER AS approved_date_key,
       strftime(order_delivered_customer_date, '%Y%m%d')::INTEGER AS delivered_customer_date_key,
       strftime(order_estimated_delivery_date, '%Y%m%d')::INTEGER AS estimated_delivery_date_key
FROM silver_orders
