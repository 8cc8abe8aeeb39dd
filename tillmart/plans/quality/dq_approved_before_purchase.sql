SELECT $figure(approved_before_purchase) FROM dq_report
