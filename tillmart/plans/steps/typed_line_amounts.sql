SELECT order_id, order_item_id, price AS raw_price, $money(price) AS price,
       freight_value AS raw_freight_value, $money(freight_value) AS freight_value
FROM raw_order_items
