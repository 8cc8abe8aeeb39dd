WITH scopes(scope) AS (VALUES ('all'), ('not_canceled')),
facts AS (
    SELECT scope, kind, buyer, payment_value, line_total, category, scored.segment_name
    FROM sliced_facts LEFT JOIN order_terms USING (order_id) LEFT JOIN rfm_snapshot_best_five scored USING (customer_id)
    JOIN scopes ON scope = 'all' OR is_canceled IS NOT TRUE
), sums AS (
    SELECT *, $per(revenue, orders) AS aov, $per(revenue, customers) AS revenue_per_customer
    FROM (
        SELECT scope, segment_name, grouping(segment_name) = 1 AS is_total, coalesce(sum(payment_value), 0) AS revenue,
               count(*) FILTER (kind = 'order') AS orders, count(*) FILTER (kind = 'payment') AS payments,
               count(DISTINCT buyer) AS customers, coalesce(sum(line_total), 0) AS item_revenue
        FROM scopes LEFT JOIN facts USING (scope) GROUP BY scope, ROLLUP (segment_name)
    )
), headings(heading) AS (
    SELECT unnest(['champions', 'loyal', 'promising', 'at_risk', 'lost', 'needs_attention', 'unsegmented', 'item_revenue'])
), cells(scope, report_name, row_label, measure_name, measure_value) AS (
    SELECT scope, 'report_overview', segment_name,
           unnest(['revenue', 'orders', 'customers', 'aov', 'revenue_per_customer', 'item_revenue']),
           unnest([revenue, orders, customers, aov, revenue_per_customer, item_revenue])
    FROM sums WHERE is_total
    UNION ALL
    SELECT scope, 'report_revenue_by_segment', segment_name, unnest(['payments', 'revenue']), unnest([payments, revenue])
    FROM sums WHERE NOT is_total AND payments > 0
    UNION ALL
    SELECT scope, 'report_segment_table', segment_name,
           unnest(['revenue', 'orders', 'customers', 'aov', 'revenue_per_customer']),
           unnest([revenue, orders, customers, aov, revenue_per_customer])
    FROM sums WHERE NOT is_total AND payments + orders > 0
    UNION ALL
    SELECT scope, 'report_category_by_segment', category, heading,
           sum(line_total) FILTER (heading IN ('item_revenue', coalesce(replace(lower(segment_name), ' ', '_'), 'unsegmented')))
    FROM facts, headings WHERE kind = 'line' GROUP BY ALL
    UNION ALL
    SELECT scope, 'segment_distribution', segment_name, unnest(['customers', 'sort_position']), unnest([customers, place])
    FROM scopes, (
        SELECT segment_name, count(*) AS customers, row_number() OVER (ORDER BY count(*) DESC, segment_name) AS place
        FROM rfm_snapshot_best_five GROUP BY segment_name
    )
    UNION ALL
    SELECT scope, 'report_at_risk_list', customer_id, unnest(['recency_days', 'frequency_orders', 'monetary_value']),
           unnest([recency_days, frequency_orders, monetary_value])
    FROM rfm_snapshot_best_five, scopes WHERE segment_name IN ('At Risk', 'Lost')
)
SELECT * REPLACE (measure_value::DECIMAL(38,2) AS measure_value) FROM cells
