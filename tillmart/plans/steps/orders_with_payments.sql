SELECT order_id, order_status, payment_sequential, payment_type, payment_value
FROM silver_orders LEFT JOIN silver_order_payments USING (order_id)
