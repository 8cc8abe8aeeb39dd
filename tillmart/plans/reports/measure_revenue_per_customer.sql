SELECT purchase_month, customer_state, $per(revenue, customers) AS revenue_per_customer FROM measures_by_month_and_state
