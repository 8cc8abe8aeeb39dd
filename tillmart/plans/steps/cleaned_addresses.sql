SELECT customer_id, customer_city AS raw_customer_city, $text(customer_city) AS customer_city,
       customer_state AS raw_customer_state, $text(customer_state) AS customer_state
FROM raw_customers
