SELECT segment_name, snapshot_date, count(*) AS customers,
       row_number() OVER (ORDER BY count(*) DESC, segment_name)::INTEGER AS sort_position
FROM rfm_snapshot_without_keys GROUP BY segment_name, snapshot_date
