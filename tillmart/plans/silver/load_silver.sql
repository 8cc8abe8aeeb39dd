WITH offered(table_name, raw_rows, usable) AS (
    SELECT 'customers', count(*), count(customer_id) FROM raw_customers
    UNION ALL SELECT 'sellers', count(*), count(seller_id) FROM raw_sellers
    UNION ALL SELECT 'products', count(*), count(product_id) FROM raw_products
    UNION ALL SELECT 'category_translation', count(*), count($text(product_category_name)) FROM raw_category_translation
    UNION ALL SELECT 'orders', count(*), count(order_id) FROM raw_orders
    UNION ALL SELECT 'order_items', count(*), count(order_id || $int(order_item_id)) FROM raw_order_items
    UNION ALL SELECT 'order_payments', count(*), count(order_id || $int(payment_sequential)) FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', count(*), count(review_id) FROM raw_order_reviews
    UNION ALL SELECT 'geolocation', count(*), count(*) FROM raw_geolocation
), kept(table_name, row_count, nulls) AS (
    SELECT 'customers', count(*), sum(list_sum([*COLUMNS(*)])) FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_customers)
    UNION ALL SELECT 'sellers', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_sellers)
    UNION ALL SELECT 'products', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_products)
    UNION ALL SELECT 'category_translation', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_category_translation)
    UNION ALL SELECT 'orders', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_orders)
    UNION ALL SELECT 'order_items', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_order_items)
    UNION ALL SELECT 'order_payments', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_order_payments)
    UNION ALL SELECT 'order_reviews', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_order_reviews)
    UNION ALL SELECT 'geolocation', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_geolocation)
), repeats(repeated_in) AS (
    SELECT 'order_items' FROM silver_order_items GROUP BY order_id, order_item_id HAVING count(*) > 1
    UNION ALL SELECT 'order_payments' FROM silver_order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1
)
SELECT table_name, raw_rows, raw_rows - usable AS invalid_key_rows, usable - row_count AS duplicate_rows, row_count,
       coalesce(nulls, 0)::BIGINT AS null_cells,
       (SELECT count(*) FROM repeats WHERE repeated_in = table_name) AS repeated_keys
FROM offered JOIN kept USING (table_name)
