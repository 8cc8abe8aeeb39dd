SELECT count(order_purchase_timestamp) AS placed, count(order_approved_at) AS approved,
       count(order_delivered_carrier_date) AS shipped, count(order_delivered_customer_date) AS delivered,
       count(*) FILTER (delay_days > 0) AS late, count(*) FILTER (is_canceled) AS canceled
FROM order_terms
