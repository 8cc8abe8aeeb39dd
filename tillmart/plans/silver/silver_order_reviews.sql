SELECT review_id, order_id,
       $byte(review_score) AS review_score,
       $text(review_comment_title) AS review_comment_title,
       $text(review_comment_message) AS review_comment_message,
       $time(review_creation_date) AS review_creation_date,
       $time(review_answer_timestamp) AS review_answer_timestamp
FROM (SELECT DISTINCT ON (review_id) * FROM raw_order_reviews WHERE review_id IS NOT NULL ORDER BY ALL)
