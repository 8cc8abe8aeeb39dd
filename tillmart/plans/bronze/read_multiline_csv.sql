SELECT file_name, f[1] AS review_id, f[2] AS order_id, f[3] AS review_score, f[4] AS review_comment_title,
       f[5] AS review_comment_message, f[6] AS review_creation_date, f[7] AS review_answer_timestamp
FROM (SELECT file_name, unnest(accepted) AS f FROM delivered_records WHERE dataset = 'order_reviews')
