SELECT sort_position, order_id, order_item_id, line_total, (ntile(5) OVER (ORDER BY sort_position))::INTEGER AS tile
FROM (SELECT *, row_number() OVER (ORDER BY line_total DESC, order_id, order_item_id) AS sort_position FROM line_totals)
