SELECT order_id, delivery_days, approval_hours FROM order_terms
