SELECT $figure(null_order_id), $figure(null_order_customer_id), $figure(null_purchase_ts) FROM dq_report
