SELECT purchase_month, customer_state, orders FROM measures_by_month_and_state
