SELECT customer_id, value AS monetary_value, row_number() OVER ranking AS sort_position,
       sum(value) OVER ranking AS running_value,
       (sum(value) OVER ranking)::DOUBLE / nullif(sum(value) OVER (), 0)::DOUBLE AS running_share
FROM (SELECT customer_id, coalesce(monetary_value, 0) AS value FROM rfm_base)
WINDOW ranking AS (ORDER BY value DESC, customer_id)
