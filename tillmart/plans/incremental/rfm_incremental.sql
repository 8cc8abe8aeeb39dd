WITH today AS (SELECT max(order_purchase_timestamp)::DATE FROM orders_upsert),
totals AS (
    SELECT customer_id, (FROM today) AS day, ((FROM today) - max(order_purchase_timestamp)::DATE)::INTEGER AS recency_days,
           count(DISTINCT order_id)::INTEGER AS frequency_orders, sum(payment_value)::DECIMAL(18,2) AS monetary_value
    FROM orders_upsert JOIN silver_customers USING (customer_id) LEFT JOIN silver_order_payments USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL AND coalesce(lower(order_status), '') NOT IN ('canceled', 'unavailable')
    GROUP BY customer_id
), fresh AS (
    SELECT * EXCLUDE (day, r_score, f_score, m_score)
    FROM (SELECT *, $quintiles(day, customer_id) FROM totals)
    JOIN segment_of_code ON rfm_code = concat(r_score, f_score, m_score)::INTEGER
)
SELECT customer_id, (FROM today) AS snapshot_date, old.segment_name AS previous_segment, fresh.* EXCLUDE (customer_id)
FROM rfm_segments old FULL JOIN fresh USING (customer_id)
