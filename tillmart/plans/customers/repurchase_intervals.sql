WITH gaps AS (
    SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY person ORDER BY purchase_date) AS gap
    FROM (SELECT DISTINCT person, purchase_date, as_of_date FROM order_terms WHERE is_valid AND person IS NOT NULL)
)
SELECT person AS customer_unique_id, count(*)::INTEGER AS purchase_days, min(gap)::INTEGER AS min_gap_days,
       median(gap)::DOUBLE AS median_gap_days, max(gap)::INTEGER AS max_gap_days,
       min(as_of_date - purchase_date)::INTEGER AS recency_days, recency_days > max_gap_days AS overdue
FROM gaps GROUP BY person HAVING count(*) > 1
