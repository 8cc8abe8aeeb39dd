SELECT max(purchase_date) AS as_of_date FROM order_terms
