SELECT $figure(dup_orders) FROM dq_report
