WITH events(role, date_key) AS (
    SELECT 'purchased', purchase_date_key FROM order_date_keys
    UNION ALL SELECT 'approved', approved_date_key FROM order_date_keys
    UNION ALL SELECT 'delivered', delivered_customer_date_key FROM order_date_keys
    UNION ALL SELECT 'promised', estimated_delivery_date_key FROM order_date_keys
    UNION ALL SELECT 'due', ship_limit_date_key FROM fact_order_items_without_keys
)
SELECT date_key, count(*) FILTER (role = 'purchased') AS purchased, count(*) FILTER (role = 'approved') AS approved,
       count(*) FILTER (role = 'delivered') AS delivered, count(*) FILTER (role = 'promised') AS promised,
       count(*) FILTER (role = 'due') AS lines_due, date_key IN (SELECT date_key FROM dim_date) AS in_calendar
FROM events WHERE date_key IS NOT NULL GROUP BY date_key
