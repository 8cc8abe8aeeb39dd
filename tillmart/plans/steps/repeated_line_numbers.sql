SELECT order_id, order_item_id, count(*) AS row_count FROM silver_order_items GROUP BY ALL HAVING row_count > 1
