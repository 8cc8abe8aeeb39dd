SELECT file_name, f[1] AS customer_id, f[2] AS customer_unique_id, f[3] AS customer_zip_code_prefix,
       f[4] AS customer_city, f[5] AS customer_state
FROM (SELECT file_name, unnest(accepted) AS f FROM delivered_records WHERE dataset = 'customers')
