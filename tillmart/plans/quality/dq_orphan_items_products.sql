SELECT $figure(orphan_items_products) FROM dq_report
