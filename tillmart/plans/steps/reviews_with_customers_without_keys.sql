SELECT review_id, order_id, known_customer AS customer_id, review_score
FROM silver_order_reviews LEFT JOIN order_terms USING (order_id)
