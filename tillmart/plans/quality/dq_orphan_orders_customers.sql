SELECT $figure(orphan_orders_customers) FROM dq_report
