SELECT order_id, order_item_id, known_customer AS customer_id, known_product AS product_id, s.seller_id,
       strftime(shipping_limit_date, '%Y%m%d')::INTEGER AS ship_limit_date_key,
       price, freight_value, line_total::DECIMAL(19,2) AS line_total
FROM line_terms l
LEFT JOIN order_terms USING (order_id)
LEFT JOIN silver_sellers s ON s.seller_id = l.seller_id
