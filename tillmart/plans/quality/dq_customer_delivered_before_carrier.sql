SELECT $figure(customer_delivered_before_carrier) FROM dq_report
