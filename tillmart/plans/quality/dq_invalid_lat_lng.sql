SELECT $figure(invalid_lat_lng) FROM dq_report
