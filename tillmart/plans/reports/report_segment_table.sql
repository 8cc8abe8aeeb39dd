SELECT *, $per(revenue, orders) AS aov, $per(revenue, customers) AS revenue_per_customer
FROM (
    SELECT segment_name, count(DISTINCT buyer) AS customers, count(*) FILTER (kind = 'order') AS orders,
           coalesce(sum(payment_value), 0) AS revenue
    FROM sliced_facts WHERE kind <> 'line' GROUP BY segment_name
)
