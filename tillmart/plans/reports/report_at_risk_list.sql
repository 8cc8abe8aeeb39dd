SELECT customer_id, customer_unique_id, customer_city, customer_state,
       segment_name, recency_days, frequency_orders, monetary_value
FROM rfm_snapshot_without_keys JOIN silver_customers USING (customer_id)
WHERE segment_name IN ('At Risk', 'Lost')
