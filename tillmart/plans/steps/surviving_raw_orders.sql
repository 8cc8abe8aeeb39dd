SELECT DISTINCT ON (order_id) * FROM raw_orders WHERE order_id IS NOT NULL ORDER BY ALL
