WITH buyers AS (
    SELECT order_id, c.customer_id AS buyer, order_purchase_timestamp::DATE AS day
    FROM orders_upsert o LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
)
SELECT * FROM load_gold WHERE table_name IN ('dim_customer', 'dim_seller', 'dim_product')
UNION ALL SELECT 'dim_date', coalesce(max(day) - min(day), DATE '2019-12-31' - DATE '2016-01-01') + 1, NULL, 0, NULL
          FROM buyers
UNION ALL SELECT 'fact_orders', count(*), count(DISTINCT buyer), count(*) - count(buyer), NULL FROM buyers
UNION ALL SELECT 'fact_order_items', count(*), count(DISTINCT buyer),
                 count(*) - count(buyer || product_id || seller_id), coalesce(sum(line_total), 0)
          FROM fact_order_items_without_keys LEFT JOIN buyers USING (order_id)
UNION ALL SELECT 'fact_payments', count(*), count(DISTINCT buyer), count(*) - count(buyer), coalesce(sum(payment_value), 0)
          FROM silver_order_payments LEFT JOIN buyers USING (order_id)
