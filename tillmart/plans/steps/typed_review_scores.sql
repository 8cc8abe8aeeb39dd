SELECT review_id, review_score AS raw_review_score, $byte(review_score) AS review_score FROM raw_order_reviews
