SELECT $figure(null_payment_value), $figure(negative_payment_value) FROM dq_report
