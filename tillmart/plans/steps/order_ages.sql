SELECT order_id, as_of_date, (as_of_date - purchase_date)::INTEGER AS age_days FROM order_terms
