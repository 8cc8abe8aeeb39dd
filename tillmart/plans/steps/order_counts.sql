SELECT count(*) AS orders, count(*) FILTER (is_valid) AS valid_orders FROM order_terms
