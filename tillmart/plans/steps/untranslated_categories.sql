SELECT lower(product_category_name) AS category, count(*) AS products
FROM silver_products
WHERE product_category_name IS NOT NULL
  AND lower(product_category_name) NOT IN (SELECT lower(product_category_name) FROM silver_category_translation)
GROUP BY 1
