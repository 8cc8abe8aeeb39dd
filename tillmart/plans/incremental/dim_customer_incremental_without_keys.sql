WITH offered AS (
    SELECT customer_id, customer_unique_id, $int(customer_zip_code_prefix), $text(customer_city), $text(customer_state)
    FROM read_raw_csv JOIN csv_drops USING (file_name) WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at DESC, file_name DESC,
                               customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) = 1
), differing AS (SELECT * FROM offered EXCEPT SELECT * FROM silver_customers)
SELECT *, 'unchanged' AS change_kind FROM silver_customers ANTI JOIN differing USING (customer_id)
UNION ALL SELECT *, 'updated' FROM differing SEMI JOIN silver_customers USING (customer_id)
UNION ALL SELECT *, 'inserted' FROM differing ANTI JOIN silver_customers USING (customer_id)
