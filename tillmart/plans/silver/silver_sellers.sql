SELECT seller_id,
       $int(seller_zip_code_prefix) AS seller_zip_code_prefix,
       $text(seller_city) AS seller_city,
       $text(seller_state) AS seller_state
FROM (SELECT DISTINCT ON (seller_id) * FROM raw_sellers WHERE seller_id IS NOT NULL ORDER BY ALL)
