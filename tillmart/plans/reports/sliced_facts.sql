-- Every order, payment and line as one row, with the slicers that it takes from its order.
SELECT facts.*, purchase_date, purchase_month, state AS customer_state, segment_name, is_valid,
       CASE WHEN kind = 'order' THEN known_customer END AS buyer
FROM (
    SELECT 'order' AS kind, order_id FROM silver_orders
    UNION ALL BY NAME SELECT 'payment' AS kind, * FROM silver_order_payments
    UNION ALL BY NAME SELECT 'line' AS kind, order_id, known_product, category, line_total FROM line_terms
) facts
LEFT JOIN order_terms USING (order_id)
LEFT JOIN rfm_segments USING (customer_id)
