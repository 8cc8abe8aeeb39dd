SELECT purchase_month, customer_state, $per(revenue, orders) AS aov FROM measures_by_month_and_state
