SELECT customer_id, customer_zip_code_prefix AS raw_customer_zip_code_prefix,
       $int(customer_zip_code_prefix) AS customer_zip_code_prefix
FROM raw_customers
