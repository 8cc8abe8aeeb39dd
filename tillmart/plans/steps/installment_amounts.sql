SELECT *, CASE WHEN payment_installments > 0 THEN $per(payment_value, payment_installments) END AS installment_value
FROM silver_order_payments
