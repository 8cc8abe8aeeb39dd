SELECT order_id, order_status, is_completed, is_canceled FROM order_terms
