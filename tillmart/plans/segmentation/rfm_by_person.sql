WITH people AS (
    SELECT person AS customer_unique_id, as_of_date AS snapshot_date,
           count(DISTINCT customer_id)::INTEGER AS accounts, min(as_of_date - purchase_date)::INTEGER AS recency_days,
           count(*)::INTEGER AS frequency_orders, sum(paid)::DECIMAL(18,2) AS monetary_value
    FROM order_terms WHERE is_valid AND person IS NOT NULL GROUP BY person, as_of_date
)
SELECT *
FROM (SELECT *, $per(monetary_value, frequency_orders) AS aov, $quintiles(snapshot_date, customer_unique_id) FROM people)
JOIN segment_of_code ON rfm_code = concat(r_score, f_score, m_score)::INTEGER
