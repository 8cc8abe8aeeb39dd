WITH days AS (
    SELECT (date_trunc('quarter', as_of_date + 1) - to_months(3 * unnest(range(8))::INTEGER))::DATE - 1 AS snapshot_date
    FROM rfm_as_of
), totals AS (
    SELECT snapshot_date, customer_id, min(snapshot_date - purchase_date)::INTEGER AS recency_days,
           count(*)::INTEGER AS frequency_orders, sum(paid)::DECIMAL(18,2) AS monetary_value
    FROM days JOIN order_terms ON purchase_date <= snapshot_date
    WHERE is_valid AND known_customer IS NOT NULL GROUP BY snapshot_date, customer_id
)
SELECT *
FROM (SELECT *, $quintiles(snapshot_date, customer_id) FROM totals)
JOIN segment_of_code ON rfm_code = concat(r_score, f_score, m_score)::INTEGER
