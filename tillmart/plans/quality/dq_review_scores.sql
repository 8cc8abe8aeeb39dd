SELECT review_score, count(*) AS cnt, row_number() OVER (ORDER BY review_score NULLS FIRST)::INTEGER AS sort_position
FROM silver_order_reviews GROUP BY review_score
