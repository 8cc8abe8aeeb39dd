SELECT product_id,
       $text(product_category_name) AS product_category_name,
       $int(product_name_lenght) AS product_name_length,
       $int(product_description_lenght) AS product_description_length,
       $int(product_photos_qty) AS product_photos_qty,
       $int(product_weight_g) AS product_weight_g,
       $int(product_length_cm) AS product_length_cm,
       $int(product_height_cm) AS product_height_cm,
       $int(product_width_cm) AS product_width_cm
FROM (SELECT DISTINCT ON (product_id) * FROM raw_products WHERE product_id IS NOT NULL ORDER BY ALL)
