-- Clean orders with the business terms spelt out; known_customer and person are null where unknown.
SELECT o.*, c.customer_id AS known_customer, c.customer_unique_id AS person, upper(c.customer_state) AS state,
       order_purchase_timestamp::DATE AS purchase_date,
       date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       coalesce(lower(order_status) = 'delivered', false) AS is_completed,
       coalesce(lower(order_status) IN ('canceled', 'unavailable'), false) AS is_canceled,
       order_purchase_timestamp IS NOT NULL AND NOT is_canceled AS is_valid,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INTEGER AS delivery_days,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date)::INTEGER AS delay_days,
       (epoch(date_trunc('hour', order_approved_at) - date_trunc('hour', order_purchase_timestamp)) / 3600)::INTEGER
           AS approval_hours,
       max(order_purchase_timestamp::DATE) OVER () AS as_of_date,
       (SELECT sum(payment_value) FROM silver_order_payments p WHERE p.order_id = o.order_id) AS paid
FROM silver_orders o
LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
