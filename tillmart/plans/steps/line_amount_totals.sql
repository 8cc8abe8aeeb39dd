SELECT coalesce(sum(price), 0) AS price, coalesce(sum(freight_value), 0) AS freight_value,
       coalesce(sum(line_total), 0) AS line_total
FROM line_terms
