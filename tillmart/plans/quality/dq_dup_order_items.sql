SELECT $figure(dup_order_items) FROM dq_report
