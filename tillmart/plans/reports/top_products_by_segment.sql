SELECT segment_name,
       row_number() OVER (PARTITION BY segment_name ORDER BY sum(line_total) DESC, known_product)::INTEGER AS sort_position,
       known_product AS product_id, category, count(*) AS units, sum(line_total) AS item_revenue
FROM sliced_facts WHERE known_product IS NOT NULL
GROUP BY segment_name, known_product, category
QUALIFY sort_position <= 10
