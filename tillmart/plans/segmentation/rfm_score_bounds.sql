WITH placed(metric, score, value) AS (
    SELECT 'monetary', m_score, monetary_value FROM rfm_scores
    UNION ALL SELECT 'recency', r_score, recency_days FROM rfm_scores
    UNION ALL SELECT 'frequency', f_score, frequency_orders FROM rfm_scores
)
SELECT metric, score, count(*) AS customers, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (scores > 1) AS split_customers
FROM (SELECT *, count(DISTINCT score) OVER (PARTITION BY metric, value) AS scores FROM placed)
GROUP BY metric, score
