SELECT category,
       sum(line_total) FILTER (segment_name = 'Champions') AS champions,
       sum(line_total) FILTER (segment_name = 'Loyal') AS loyal,
       sum(line_total) FILTER (segment_name = 'Promising') AS promising,
       sum(line_total) FILTER (segment_name = 'At Risk') AS at_risk,
       sum(line_total) FILTER (segment_name = 'Lost') AS lost,
       sum(line_total) FILTER (segment_name = 'Needs Attention') AS needs_attention,
       sum(line_total) FILTER (segment_name IS NULL) AS unsegmented,
       sum(line_total) AS item_revenue
FROM sliced_facts WHERE kind = 'line' GROUP BY category
