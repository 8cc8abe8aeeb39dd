SELECT purchase_month, state AS customer_state, count(*) AS orders, avg(delivery_days) AS avg_delivery_days,
       avg(approval_hours) AS avg_approval_hours, count(*) FILTER (delay_days > 0) AS late_orders,
       late_orders / nullif(count(delay_days), 0) AS late_share
FROM order_terms WHERE is_completed AND purchase_date IS NOT NULL GROUP BY purchase_month, state
