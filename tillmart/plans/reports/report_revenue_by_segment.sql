SELECT segment_name, count(*) AS payments, coalesce(sum(payment_value), 0) AS revenue
FROM sliced_facts WHERE kind = 'payment' GROUP BY segment_name
