SELECT $figure(orphan_items_sellers) FROM dq_report
