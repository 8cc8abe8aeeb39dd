-- All 125 codes with their segment.
SELECT (r * 100 + f * 10 + m)::INTEGER AS rfm_code,
       CASE WHEN least(r, f, m) >= 4 THEN 'Champions'
            WHEN r >= 4 THEN CASE WHEN f >= 3 THEN 'Loyal' ELSE 'Promising' END
            WHEN r <= 2 AND greatest(f, m) >= 4 THEN 'At Risk'
            WHEN r = 1 AND f <= 2 THEN 'Lost'
            ELSE 'Needs Attention' END AS segment_name
FROM range(1, 6) AS recency(r), range(1, 6) AS frequency(f), range(1, 6) AS monetary(m)
