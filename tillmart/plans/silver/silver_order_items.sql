SELECT *
FROM (
    SELECT order_id, $int(order_item_id) AS order_item_id, product_id, seller_id,
           $time(shipping_limit_date) AS shipping_limit_date,
           $money(price) AS price,
           $money(freight_value) AS freight_value
    FROM raw_order_items
)
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
