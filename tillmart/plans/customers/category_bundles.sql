-- Grows the frequent sets one category at a time, keeping for each the baskets that contain it.
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, category, count(DISTINCT order_id) OVER () AS baskets
    FROM line_terms JOIN order_terms USING (order_id) WHERE is_valid AND category IS NOT NULL
), items AS (
    SELECT *, count(*) OVER (PARTITION BY category) / baskets AS share FROM contents
), grown(order_id, categories, by_chance, baskets) AS (
    SELECT order_id, [category], share, baskets FROM items
    UNION ALL
    SELECT order_id, list_append(categories, category), by_chance * share, items.baskets
    FROM grown JOIN items USING (order_id) WHERE category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(5, items.baskets / 500)
)
SELECT categories, len(categories)::INTEGER AS bundle_size, count(*) AS orders,
       count(*) / max(baskets) AS support, count(*) / max(baskets) / max(by_chance) AS lift
FROM grown WHERE len(categories) > 1 GROUP BY categories
