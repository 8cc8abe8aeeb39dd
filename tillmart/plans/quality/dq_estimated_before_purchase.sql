SELECT $figure(estimated_before_purchase) FROM dq_report
