SELECT $figure(delivered_before_purchase) FROM dq_report
