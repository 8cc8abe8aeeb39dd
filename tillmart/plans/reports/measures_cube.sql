SELECT * EXCLUDE (item_revenue), $per(revenue, orders) AS aov, $per(revenue, customers) AS revenue_per_customer, item_revenue
FROM (
    SELECT grouping(purchase_month, customer_state, segment_name)::INTEGER AS rollup_level,
           purchase_month, customer_state, segment_name, coalesce(sum(payment_value), 0) AS revenue,
           count(*) FILTER (kind = 'order') AS orders, count(DISTINCT buyer) AS customers,
           coalesce(sum(line_total), 0) AS item_revenue
    FROM sliced_facts GROUP BY CUBE (purchase_month, customer_state, segment_name) HAVING count(*) > 0
)
