SELECT $figure(orphan_payments_orders) FROM dq_report
