SELECT check_value AS total_payments FROM dq_report WHERE check_name = 'total_payments'
