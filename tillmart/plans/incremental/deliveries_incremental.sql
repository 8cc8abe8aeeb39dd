WITH buyers AS (
    SELECT order_id, c.customer_id AS buyer
    FROM silver_orders o LEFT JOIN dim_customer_incremental_without_keys c ON c.customer_id = o.customer_id
)
SELECT * FROM load_gold WHERE table_name IN ('dim_date', 'dim_seller', 'dim_product')
UNION ALL SELECT 'dim_customer', count(*), count(*), 0, NULL FROM dim_customer_incremental_without_keys
UNION ALL SELECT 'fact_orders', count(*), count(DISTINCT buyer), count(*) - count(buyer), NULL FROM buyers
UNION ALL SELECT 'fact_order_items', count(*), count(DISTINCT buyer),
                 count(*) - count(buyer || product_id || seller_id), coalesce(sum(line_total), 0)
          FROM fact_order_items_without_keys LEFT JOIN buyers USING (order_id)
UNION ALL SELECT 'fact_payments', count(*), count(DISTINCT buyer),
                 count(*) - count(buyer), coalesce(sum(payment_value), 0)
          FROM payments_upsert LEFT JOIN buyers USING (order_id)
