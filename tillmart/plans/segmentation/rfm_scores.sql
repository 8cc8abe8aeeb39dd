SELECT customer_id, recency_days, frequency_orders, monetary_value, $quintiles(as_of_date, customer_id)
FROM rfm_metrics WHERE customer_id IS NOT NULL
