SELECT order_id, check_name, epoch(cause - effect)::BIGINT AS seconds_early
FROM (
    SELECT order_id, unnest([
        {check_name: 'approved_before_purchase', cause: order_purchase_timestamp, effect: order_approved_at},
        {check_name: 'customer_delivered_before_carrier', cause: order_delivered_carrier_date,
         effect: order_delivered_customer_date},
        {check_name: 'delivered_before_purchase', cause: order_purchase_timestamp, effect: order_delivered_customer_date},
        {check_name: 'estimated_before_purchase', cause: order_purchase_timestamp::DATE::TIMESTAMP,
         effect: order_estimated_delivery_date::TIMESTAMP}
    ], recursive := true)
    FROM silver_orders
)
WHERE effect < cause
