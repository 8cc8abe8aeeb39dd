WITH offered AS (
    SELECT review_id, order_id, $byte(review_score), $text(review_comment_title), $text(review_comment_message),
           $time(review_creation_date), $time(review_answer_timestamp)
    FROM read_multiline_csv JOIN csv_drops USING (file_name)
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC, file_name DESC,
                               order_id, review_score, review_comment_title, review_comment_message,
                               review_creation_date, review_answer_timestamp) = 1
), differing AS (SELECT * FROM offered EXCEPT SELECT * FROM silver_order_reviews)
SELECT *, 'unchanged' AS change_kind FROM silver_order_reviews ANTI JOIN differing USING (review_id)
UNION ALL SELECT *, 'updated' FROM differing SEMI JOIN silver_order_reviews USING (review_id)
UNION ALL SELECT *, 'inserted' FROM differing ANTI JOIN silver_order_reviews USING (review_id)
