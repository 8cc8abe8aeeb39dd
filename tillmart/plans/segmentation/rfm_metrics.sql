SELECT *, $per(monetary_value, frequency_orders) AS aov
FROM (
    SELECT known_customer AS customer_id, as_of_date, max(purchase_date) AS last_purchase_date,
           min(as_of_date - purchase_date)::INTEGER AS recency_days,
           count(*)::INTEGER AS frequency_orders, sum(paid)::DECIMAL(18,2) AS monetary_value
    FROM order_terms WHERE is_valid GROUP BY known_customer, as_of_date
)
