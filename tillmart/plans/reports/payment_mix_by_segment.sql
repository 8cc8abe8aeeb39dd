SELECT segment_name, lower(payment_type) AS payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       coalesce(sum(payment_value), 0) AS revenue, avg(payment_installments) AS avg_installments
FROM sliced_facts WHERE kind = 'payment' GROUP BY 1, 2
