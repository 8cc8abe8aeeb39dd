SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(*) FILTER (change_kind IS NULL) AS orders_before, count(change_kind) AS orders_after,
       count(change_kind) FILTER (lower(order_status) = 'delivered') AS completed_after,
       count(change_kind) FILTER (lower(order_status) IN ('canceled', 'unavailable')) AS canceled_after,
       count(change_kind) FILTER (c.customer_id IS NULL) AS unresolved_after,
       bool_or(order_id IN (SELECT order_id FROM latest_orders)) AS touched
FROM (SELECT * FROM silver_orders UNION ALL BY NAME SELECT * FROM orders_upsert) o
LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
GROUP BY 1
