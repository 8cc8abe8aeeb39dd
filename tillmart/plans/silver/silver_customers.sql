SELECT customer_id, customer_unique_id,
       $int(customer_zip_code_prefix) AS customer_zip_code_prefix,
       $text(customer_city) AS customer_city,
       $text(customer_state) AS customer_state
FROM (SELECT DISTINCT ON (customer_id) * FROM raw_customers WHERE customer_id IS NOT NULL ORDER BY ALL)
