SELECT order_id, order_item_id, price, freight_value, line_total::DECIMAL(19,2) AS line_total FROM line_terms
