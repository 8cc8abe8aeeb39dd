SELECT *, units / sum(units) OVER (PARTITION BY customer_unique_id) AS person_share,
       units / sum(units) OVER (PARTITION BY customer_unique_id)
           / (sum(units) OVER (PARTITION BY category) / sum(units) OVER ()) AS lift
FROM (
    SELECT person AS customer_unique_id, category, count(*) AS units, sum(line_total) AS item_revenue
    FROM line_terms JOIN order_terms USING (order_id)
    WHERE is_valid AND person IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
