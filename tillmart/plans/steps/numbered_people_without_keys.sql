SELECT customer_unique_id, count(*) AS accounts FROM silver_customers WHERE customer_unique_id IS NOT NULL GROUP BY ALL
