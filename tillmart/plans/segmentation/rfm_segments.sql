SELECT customer_id, rfm_code, segment_name FROM rfm_snapshot_without_keys
