SELECT * FROM raw_order_payments WHERE order_id IS NOT NULL AND $int(payment_sequential) IS NOT NULL
