SELECT grouping(category, purchase_month)::INTEGER AS rollup_level, category, purchase_month,
       count(*) AS units, count(DISTINCT known_customer) AS customers
FROM line_terms JOIN order_terms USING (order_id) WHERE is_valid AND known_customer IS NOT NULL
GROUP BY CUBE (category, purchase_month) HAVING count(*) > 0
