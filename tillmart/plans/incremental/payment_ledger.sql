SELECT * EXCLUDE (is_last),
       CASE WHEN is_last THEN 'kept'
            WHEN bool_or(is_last) OVER (
                PARTITION BY order_id, payment_sequential, payment_type, payment_installments, payment_value
            ) THEN 'copy'
            ELSE 'displaced' END AS outcome
FROM (
    SELECT *, count(*) AS times_sent
    FROM (
        SELECT * FROM offered_payments
        UNION ALL BY NAME SELECT * FROM silver_order_payments SEMI JOIN offered_payments USING (order_id, payment_sequential)
    )
    GROUP BY ALL
)
