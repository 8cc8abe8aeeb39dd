-- Clean lines with their total and their English category.
SELECT l.*, coalesce(price, 0)::DECIMAL(19,2) + coalesce(freight_value, 0) AS line_total,
       p.product_id AS known_product, p.product_category_english AS category
FROM silver_order_items l
LEFT JOIN translated_products p ON p.product_id = l.product_id
