SELECT purchase_month, customer_state, revenue FROM measures_by_month_and_state
