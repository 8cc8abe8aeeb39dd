SELECT as_of_date AS snapshot_date, m.* EXCLUDE (as_of_date, last_purchase_date), r_score, f_score, m_score, named.*
FROM rfm_metrics m
JOIN rfm_scores USING (customer_id)
JOIN segment_of_code named ON rfm_code = concat(r_score, f_score, m_score)::INTEGER
