WITH cleaned AS (
    SELECT table_name, column_name, is_real,
           CASE WHEN kind = 'id' THEN 32 WHEN kind = 'int' THEN NULL
                WHEN column_name LIKE '%state' THEN 2 WHEN column_name IN ('order_status', 'payment_type') THEN 50
                WHEN column_name LIKE '%title' THEN 500 WHEN column_name LIKE '%message' THEN 2000 ELSE 200 END AS max_width,
           table_name || '.' || column_name IN (
               'customers.customer_id', 'sellers.seller_id', 'products.product_id',
               'category_translation.product_category_name', 'orders.order_id', 'order_reviews.review_id',
               'order_items.order_id', 'order_items.order_item_id',
               'order_payments.order_id', 'order_payments.payment_sequential') AS required,
           CASE kind WHEN 'id' THEN value WHEN 'text' THEN $text(value) ELSE ($int(value))::VARCHAR END AS clean
    FROM raw_cells WHERE kind IN ('id', 'text') OR column_name IN ('order_item_id', 'payment_sequential')
)
SELECT table_name, column_name, max_width, required, count(*) FILTER (is_real AND clean IS NULL) AS null_rows,
       count(*) FILTER (length(clean) > max_width) AS too_wide_rows,
       (max(length(clean)) FILTER (max_width IS NOT NULL))::INTEGER AS longest,
       too_wide_rows = 0 AND NOT (required AND null_rows > 0) AS passed
FROM cleaned GROUP BY table_name, column_name, max_width, required
