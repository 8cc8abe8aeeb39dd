SELECT check_name, missing_id, count(*) AS child_rows
FROM (
    SELECT 'orphan_order_items', order_id FROM silver_order_items ANTI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'orphan_orders_customers', customer_id FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
    UNION ALL SELECT 'orphan_items_products', product_id FROM silver_order_items ANTI JOIN silver_products USING (product_id)
    UNION ALL SELECT 'orphan_items_sellers', seller_id FROM silver_order_items ANTI JOIN silver_sellers USING (seller_id)
    UNION ALL SELECT 'orphan_payments_orders', order_id FROM silver_order_payments ANTI JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'orphan_reviews_orders', order_id FROM silver_order_reviews ANTI JOIN silver_orders USING (order_id)
) AS unmatched(check_name, missing_id)
WHERE missing_id IS NOT NULL GROUP BY ALL
