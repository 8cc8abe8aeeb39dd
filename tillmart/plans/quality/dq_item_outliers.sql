SELECT row_number() OVER (ORDER BY price DESC, freight_value DESC, order_id, order_item_id)::INTEGER AS sort_position,
       order_id, order_item_id, price, freight_value
FROM silver_order_items WHERE greatest(price, freight_value) > 5000
QUALIFY sort_position <= 20
