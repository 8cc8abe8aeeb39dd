SELECT *
FROM (
    SELECT order_id, $int(payment_sequential) AS payment_sequential,
           $text(payment_type) AS payment_type,
           $int(payment_installments) AS payment_installments,
           $money(payment_value) AS payment_value
    FROM raw_order_payments
)
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
