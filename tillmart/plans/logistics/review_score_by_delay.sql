SELECT ceil(delay_days / 7)::INTEGER AS delay_weeks, count(*) AS reviews, avg(review_score) AS avg_review_score,
       count(*) FILTER (review_score <= 2) AS low_reviews
FROM silver_order_reviews JOIN order_terms USING (order_id) WHERE review_score BETWEEN 1 AND 5 GROUP BY 1
