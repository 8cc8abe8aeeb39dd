SELECT *, row_number() OVER (ORDER BY cnt DESC, order_status NULLS FIRST)::INTEGER AS sort_position
FROM (SELECT lower(order_status) AS order_status, count(*) AS cnt FROM silver_orders GROUP BY 1)
