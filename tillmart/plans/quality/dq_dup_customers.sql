SELECT $figure(dup_customers) FROM dq_report
