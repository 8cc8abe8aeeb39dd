SELECT $figure(null_customer_id), $figure(null_customer_unique_id), $figure(null_customer_state) FROM dq_report
