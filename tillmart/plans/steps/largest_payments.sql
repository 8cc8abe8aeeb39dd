SELECT order_id, payment_sequential, payment_value,
       row_number() OVER (ORDER BY payment_value DESC, order_id, payment_sequential)::INTEGER AS sort_position
FROM silver_order_payments QUALIFY sort_position <= 20
