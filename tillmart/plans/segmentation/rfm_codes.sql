SELECT r_score, f_score, m_score, rfm_code, segment_name, count(*) AS customers FROM rfm_snapshot_without_keys GROUP BY ALL
