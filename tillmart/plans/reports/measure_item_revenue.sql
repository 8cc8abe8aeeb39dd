SELECT category, count(*) AS units, sum(line_total) AS item_revenue FROM line_terms GROUP BY category
