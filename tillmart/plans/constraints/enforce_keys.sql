WITH keyed(table_name, key_text, key_number, whole_row) AS (
    SELECT 'order_items', order_id, $int(order_item_id), [*COLUMNS(*)] FROM raw_order_items
    UNION ALL SELECT 'order_payments', order_id, $int(payment_sequential), [*COLUMNS(*)] FROM raw_order_payments
    UNION ALL SELECT 'customers', customer_id, NULL, [*COLUMNS(*)] FROM raw_customers
    UNION ALL SELECT 'sellers', seller_id, NULL, [*COLUMNS(*)] FROM raw_sellers
    UNION ALL SELECT 'products', product_id, NULL, [*COLUMNS(*)] FROM raw_products
    UNION ALL SELECT 'orders', order_id, NULL, [*COLUMNS(*)] FROM raw_orders
    UNION ALL SELECT 'order_reviews', review_id, NULL, [*COLUMNS(*)] FROM raw_order_reviews
    UNION ALL SELECT 'category_translation', lower($text(product_category_name)), NULL, [*COLUMNS(*)]
              FROM raw_category_translation
)
SELECT table_name, key_text, key_number,
       CASE WHEN key_text IS NULL OR (key_number IS NULL AND table_name IN ('order_items', 'order_payments'))
            THEN 'null_key' ELSE 'repeated_key' END AS violation,
       count(*) AS row_count, count(DISTINCT whole_row) AS versions
FROM keyed GROUP BY table_name, key_text, key_number HAVING violation = 'null_key' OR row_count > 1
