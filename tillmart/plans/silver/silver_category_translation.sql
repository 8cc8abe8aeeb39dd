SELECT $text(local_name) AS product_category_name, $text(english_name) AS product_category_name_english
FROM raw_category_translation AS names(local_name, english_name)
WHERE $text(local_name) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower($text(local_name)) ORDER BY local_name, english_name) = 1
