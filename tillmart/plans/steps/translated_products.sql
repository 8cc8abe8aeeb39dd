SELECT p.*, t.product_category_name_english AS product_category_english
FROM silver_products p
LEFT JOIN silver_category_translation t ON lower(t.product_category_name) = lower(p.product_category_name)
