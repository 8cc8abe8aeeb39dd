WITH days AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS day FROM order_terms
), sums AS (
    SELECT day AS purchase_date, count(*) FILTER (kind = 'order') AS orders, count(DISTINCT buyer) AS customers,
           coalesce(sum(payment_value), 0) AS revenue, coalesce(sum(line_total), 0) AS item_revenue
    FROM days LEFT JOIN sliced_facts ON purchase_date = day AND is_valid GROUP BY day
)
SELECT *, $per(revenue, orders) AS aov,
       sum(revenue) OVER (ORDER BY purchase_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (ORDER BY purchase_date) AS revenue_to_date
FROM sums
