SELECT customer_id, snapshot_date, recency_days, frequency_orders, monetary_value, aov,
       (6 - r_score)::SMALLINT AS r_score, (6 - f_score)::SMALLINT AS f_score, (6 - m_score)::SMALLINT AS m_score,
       named.*, s.segment_name AS default_segment
FROM rfm_snapshot_without_keys s
JOIN segment_of_code named ON named.rfm_code = 666 - s.rfm_code
