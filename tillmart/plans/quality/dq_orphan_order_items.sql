SELECT $figure(orphan_order_items) FROM dq_report
