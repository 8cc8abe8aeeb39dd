WITH habits AS (
    SELECT person AS customer_unique_id, min(as_of_date - purchase_date)::INTEGER AS recency_days,
           max(as_of_date - purchase_date)::INTEGER AS tenure_days, count(*)::INTEGER AS frequency_orders,
           sum(paid)::DECIMAL(18,2) AS monetary_value, avg(delivery_days) AS avg_delivery_days,
           (count(*) FILTER (delay_days > 0))::INTEGER AS late_orders, max(delay_days) AS max_delay_days
    FROM order_terms WHERE is_valid AND person IS NOT NULL GROUP BY person
), ratings AS (
    SELECT person AS customer_unique_id, avg(review_score) AS avg_review_score
    FROM silver_order_reviews JOIN order_terms USING (order_id)
    WHERE is_valid AND review_score BETWEEN 1 AND 5 GROUP BY person
), tastes AS (
    SELECT customer_unique_id, count(*) AS categories, first(category ORDER BY units DESC, category) AS top_category
    FROM category_affinity GROUP BY customer_unique_id
)
SELECT habits.*, avg_review_score, coalesce(categories, 0)::INTEGER AS category_count, top_category
FROM habits LEFT JOIN ratings USING (customer_unique_id) LEFT JOIN tastes USING (customer_unique_id)
