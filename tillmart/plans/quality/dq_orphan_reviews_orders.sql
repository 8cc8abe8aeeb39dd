SELECT $figure(orphan_reviews_orders) FROM dq_report
