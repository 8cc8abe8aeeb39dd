WITH by_order AS (
    SELECT f.*, unnest(['year', 'quarter', 'day_name', 'customer_city']) AS slicer,
           unnest([year(purchase_date)::VARCHAR, quarter(purchase_date)::VARCHAR, dayname(purchase_date),
                   lower(customer_city)]) AS slice_value
    FROM sliced_facts f LEFT JOIN silver_orders USING (order_id) LEFT JOIN silver_customers USING (customer_id)
), by_seller AS (
    SELECT o.order_id AS known_order, known_customer, line_total,
           unnest(['seller_id', 'seller_city', 'seller_state']) AS slicer,
           unnest([s.seller_id, lower(seller_city), upper(seller_state)]) AS slice_value
    FROM line_terms l LEFT JOIN silver_sellers s ON s.seller_id = l.seller_id LEFT JOIN order_terms o ON o.order_id = l.order_id
), sums AS (
    SELECT slicer, slice_value, coalesce(sum(payment_value), 0) AS revenue, count(*) FILTER (kind = 'order') AS orders,
           count(DISTINCT buyer) AS customers, coalesce(sum(line_total), 0) AS item_revenue
    FROM by_order GROUP BY ALL
    UNION ALL
    SELECT slicer, slice_value, NULL, count(DISTINCT known_order), count(DISTINCT known_customer), sum(line_total)
    FROM by_seller GROUP BY slicer, slice_value
)
SELECT * EXCLUDE (item_revenue), $per(revenue, orders) AS aov, $per(revenue, customers) AS revenue_per_customer, item_revenue
FROM sums
