SELECT check_value AS total_items_plus_freight FROM dq_report WHERE check_name = 'total_items_plus_freight'
