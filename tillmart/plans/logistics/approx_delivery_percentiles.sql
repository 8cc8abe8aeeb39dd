SELECT seller_id, len(days) AS units, days[(units * 50 + 99) // 100] AS p50_days,
       days[(units * 90 + 99) // 100] AS p90_days, days[(units * 99 + 99) // 100] AS p99_days
FROM (
    SELECT seller_id, list(delivery_days ORDER BY delivery_days) AS days
    FROM silver_order_items JOIN order_terms USING (order_id) JOIN silver_sellers USING (seller_id)
    WHERE is_valid AND delivery_days >= 0 GROUP BY seller_id
)
