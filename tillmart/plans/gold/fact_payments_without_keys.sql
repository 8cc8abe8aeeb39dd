SELECT order_id, payment_sequential, known_customer AS customer_id, payment_type, payment_installments, payment_value
FROM silver_order_payments LEFT JOIN order_terms USING (order_id)
