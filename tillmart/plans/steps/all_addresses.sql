SELECT 'customer' AS party, customer_id AS party_id, customer_zip_code_prefix AS zip_code_prefix,
       customer_city AS city, customer_state AS state
FROM silver_customers
UNION ALL SELECT 'seller', * FROM silver_sellers
