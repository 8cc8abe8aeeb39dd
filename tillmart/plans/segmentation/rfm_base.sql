SELECT customer_id, last_purchase_date, frequency_orders, monetary_value FROM rfm_metrics WHERE customer_id IS NOT NULL
