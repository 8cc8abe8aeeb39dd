SELECT $figure(dup_products) FROM dq_report
