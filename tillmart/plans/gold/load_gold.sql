SELECT 'fact_payments' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       count(*) - count(customer_id) AS unresolved_rows, coalesce(sum(payment_value), 0) AS amount
FROM fact_payments_without_keys
UNION ALL SELECT 'fact_order_items', count(*), count(DISTINCT customer_id),
                 count(*) - count(customer_id || product_id || seller_id), coalesce(sum(line_total), 0)
          FROM fact_order_items_without_keys
UNION ALL SELECT 'fact_orders', count(*), count(DISTINCT customer_id), count(*) - count(customer_id), NULL
          FROM fact_orders_without_keys
UNION ALL SELECT 'dim_customer', count(*), count(*), 0, NULL FROM silver_customers
UNION ALL SELECT 'dim_seller', count(*), NULL, 0, NULL FROM silver_sellers
UNION ALL SELECT 'dim_product', count(*), NULL, 0, NULL FROM silver_products
UNION ALL SELECT 'dim_date', count(*), NULL, 0, NULL FROM dim_date
