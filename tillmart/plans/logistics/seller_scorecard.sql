WITH sold AS (SELECT * FROM line_terms JOIN order_terms USING (order_id) WHERE is_valid),
ratings AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN silver_order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5 GROUP BY seller_id
)
SELECT seller_id, count(order_id) AS units, count(DISTINCT order_id) AS orders, count(DISTINCT known_customer) AS customers,
       coalesce(sum(line_total), 0) AS item_revenue,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_handovers, avg_review_score
FROM silver_sellers LEFT JOIN sold USING (seller_id) LEFT JOIN ratings USING (seller_id)
GROUP BY seller_id, avg_review_score
