SELECT product_id, max(shipping_limit_date) AS last_shipping_limit, count(DISTINCT order_id) AS orders,
       sum(line_total) AS item_revenue
FROM line_terms GROUP BY product_id
