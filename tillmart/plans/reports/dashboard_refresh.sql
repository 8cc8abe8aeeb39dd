SELECT report_name, row_count, coalesce(control_total, 0)::DECIMAL(38,2) AS control_total
FROM (
    SELECT 'report_overview', count(*), sum(revenue) FROM report_overview
    UNION ALL SELECT 'report_revenue_by_segment', count(*), sum(revenue) FROM report_revenue_by_segment
    UNION ALL SELECT 'report_segment_table', count(*), sum(orders)::BIGINT FROM report_segment_table
    UNION ALL SELECT 'segment_distribution', count(*), sum(customers)::BIGINT FROM segment_distribution
    UNION ALL SELECT 'report_category_by_segment', count(*), sum(item_revenue) FROM report_category_by_segment
    UNION ALL SELECT 'report_at_risk_list', count(*), sum(monetary_value) FROM report_at_risk_list
) AS audits(report_name, row_count, control_total)
