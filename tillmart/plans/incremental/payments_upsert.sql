SELECT * FROM silver_order_payments ANTI JOIN offered_payments USING (order_id, payment_sequential)
UNION ALL SELECT DISTINCT * EXCLUDE (arrived_at, file_name, is_last) FROM offered_payments WHERE is_last
