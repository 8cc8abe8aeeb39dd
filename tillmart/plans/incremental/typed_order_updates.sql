SELECT DISTINCT order_id, customer_id,
       $text(order_status) AS order_status,
       $time(order_purchase_timestamp) AS order_purchase_timestamp,
       $time(order_approved_at) AS order_approved_at,
       $time(order_delivered_carrier_date) AS order_delivered_carrier_date,
       $time(order_delivered_customer_date) AS order_delivered_customer_date,
       $date(order_estimated_delivery_date) AS order_estimated_delivery_date,
       update_id, changed_at, received_at
FROM raw_order_updates
