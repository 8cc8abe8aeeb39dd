SELECT purchase_month, customer_state, coalesce(sum(payment_value), 0) AS revenue,
       count(*) FILTER (kind = 'order') AS orders, count(DISTINCT buyer) AS customers
FROM sliced_facts WHERE kind <> 'line' GROUP BY purchase_month, customer_state
