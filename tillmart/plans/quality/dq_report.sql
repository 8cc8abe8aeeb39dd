WITH findings(check_name, amount) AS (
    SELECT check_name, child_rows FROM dq_orphans
    UNION ALL SELECT check_name, 1 FROM dq_timeline_violations
    UNION ALL SELECT 'dup_customers', 1 FROM silver_customers GROUP BY customer_id HAVING count(*) > 1
    UNION ALL SELECT 'dup_orders', 1 FROM silver_orders GROUP BY order_id HAVING count(*) > 1
    UNION ALL SELECT 'dup_products', 1 FROM silver_products GROUP BY product_id HAVING count(*) > 1
    UNION ALL SELECT 'dup_order_items', 1 FROM repeated_line_numbers
    UNION ALL SELECT unnest(['null_customer_id', 'null_customer_unique_id', 'null_customer_state']),
                     (unnest([customer_id, customer_unique_id, customer_state]) IS NULL)::INTEGER FROM silver_customers
    UNION ALL SELECT unnest(['null_order_id', 'null_order_customer_id', 'null_purchase_ts']),
                     (unnest([order_id, customer_id, order_purchase_timestamp::VARCHAR]) IS NULL)::INTEGER FROM silver_orders
    UNION ALL SELECT unnest(['null_item_order_id', 'null_item_id', 'null_product_id', 'null_seller_id', 'null_price']),
                     (unnest([order_id, order_item_id::VARCHAR, product_id, seller_id, price::VARCHAR]) IS NULL)::INTEGER
              FROM silver_order_items
    UNION ALL SELECT 'null_payment_value', 1 FROM silver_order_payments WHERE payment_value IS NULL
    UNION ALL SELECT 'null_review_score', 1 FROM silver_order_reviews WHERE review_score IS NULL
    UNION ALL SELECT 'null_geo_zip_prefix', 1 FROM silver_geolocation WHERE geolocation_zip_code_prefix IS NULL
    UNION ALL SELECT 'negative_price', 1 FROM silver_order_items WHERE price < 0
    UNION ALL SELECT 'negative_freight', 1 FROM silver_order_items WHERE freight_value < 0
    UNION ALL SELECT 'negative_payment_value', 1 FROM silver_order_payments WHERE payment_value < 0
    UNION ALL SELECT 'invalid_lat_lng', 1 FROM silver_geolocation WHERE abs(geolocation_lat) > 90 OR abs(geolocation_lng) > 180
    UNION ALL SELECT 'total_items_plus_freight', line_total FROM line_terms
    UNION ALL SELECT 'total_payments', payment_value FROM silver_order_payments
), checks(check_name) AS (
    SELECT unnest(regexp_extract_all('
        dup_customers dup_orders dup_products dup_order_items
        orphan_order_items orphan_orders_customers orphan_items_products orphan_items_sellers
        orphan_payments_orders orphan_reviews_orders
        null_customer_id null_customer_unique_id null_customer_state null_order_id null_order_customer_id null_purchase_ts
        null_item_order_id null_item_id null_product_id null_seller_id null_price
        null_payment_value null_review_score null_geo_zip_prefix
        approved_before_purchase customer_delivered_before_carrier delivered_before_purchase estimated_before_purchase
        negative_price negative_freight negative_payment_value invalid_lat_lng total_items_plus_freight total_payments
    ', '\w+'))
)
SELECT check_name, coalesce(sum(amount), 0) AS check_value FROM checks LEFT JOIN findings USING (check_name) GROUP BY ALL
