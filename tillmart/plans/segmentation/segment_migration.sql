WITH totals AS (
    SELECT as_of_date, customer_id, min(as_of_date - 90 - purchase_date) AS recency_days,
           count(*) AS frequency_orders, sum(paid) AS monetary_value
    FROM order_terms
    WHERE is_valid AND known_customer IS NOT NULL AND purchase_date <= as_of_date - 90 GROUP BY as_of_date, customer_id
), earlier AS (
    SELECT *
    FROM (SELECT *, $quintiles(as_of_date, customer_id) FROM totals)
    JOIN segment_of_code ON rfm_code = concat(r_score, f_score, m_score)::INTEGER
)
SELECT earlier.segment_name AS from_segment, later.segment_name AS to_segment, count(*) AS customers,
       coalesce(sum(later.monetary_value), 0) - coalesce(sum(earlier.monetary_value), 0) AS monetary_change
FROM rfm_snapshot_without_keys later LEFT JOIN earlier USING (customer_id)
GROUP BY 1, 2
