SELECT payment_type, count(*) AS cnt FROM silver_order_payments GROUP BY payment_type
