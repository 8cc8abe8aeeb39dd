SELECT order_id, known_customer AS customer_id, k.* EXCLUDE (order_id),
       order_status, is_completed, is_canceled, delivery_days, approval_hours
FROM order_terms JOIN order_date_keys k USING (order_id)
