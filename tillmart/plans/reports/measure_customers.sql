SELECT purchase_month, customer_state, customers FROM measures_by_month_and_state
