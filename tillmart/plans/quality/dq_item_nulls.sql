SELECT $figure(null_item_order_id), $figure(null_item_id), $figure(null_product_id), $figure(null_seller_id) FROM dq_report
