WITH probes AS (
    SELECT (SELECT strftime(max(purchase_date), '%Y-%m') FROM order_terms) AS month,
           (SELECT known_customer FROM order_terms WHERE known_customer IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS customer,
           (SELECT known_product FROM line_terms WHERE known_product IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS product
)
SELECT 'orders_by_month' AS lookup_name, month AS lookup_value,
       (SELECT count(*) FROM order_terms WHERE strftime(purchase_date, '%Y-%m') = month) AS row_count FROM probes
UNION ALL SELECT 'orders_by_customer', customer, (SELECT count(*) FROM silver_orders WHERE customer_id = customer) FROM probes
UNION ALL SELECT 'lines_by_customer', customer,
                 (SELECT count(*) FROM fact_order_items_without_keys WHERE customer_id = customer) FROM probes
UNION ALL SELECT 'lines_by_product', product, (SELECT count(*) FROM line_terms WHERE product_id = product) FROM probes
UNION ALL SELECT 'all_orders', NULL, count(*) FROM silver_orders
UNION ALL SELECT 'all_lines', NULL, count(*) FROM silver_order_items
