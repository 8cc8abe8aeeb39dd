WITH billed AS (SELECT order_id, count(*) AS n, sum(line_total) AS amount FROM line_terms GROUP BY order_id),
     paid AS (SELECT order_id, count(*) AS n, sum(payment_value) AS amount FROM silver_order_payments GROUP BY order_id)
SELECT order_id, o.order_id IS NOT NULL AS order_known,
       coalesce(billed.n, 0) AS line_count, coalesce(paid.n, 0) AS payment_count,
       coalesce(billed.amount, 0) AS items_total, coalesce(paid.amount, 0) AS payments_total,
       payments_total - items_total AS difference,
       CASE WHEN line_count + payment_count = 0 THEN 'empty'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN payment_count = 0 THEN 'no_payments'
            ELSE ['underpaid', 'balanced', 'overpaid'][sign(difference)::INTEGER + 2] END AS outcome
FROM silver_orders o FULL JOIN billed USING (order_id) FULL JOIN paid USING (order_id)
