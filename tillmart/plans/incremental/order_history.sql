WITH states AS (
    SELECT *, (customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
               order_delivered_customer_date, order_estimated_delivery_date) AS state
    FROM (SELECT * FROM silver_orders UNION ALL BY NAME SELECT * FROM typed_order_updates WHERE order_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
)
SELECT order_id, (row_number() OVER life)::INTEGER AS version_number,
       * EXCLUDE (order_id, update_id, changed_at, received_at, state),
       changed_at AS valid_from, lead(changed_at) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW life AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
