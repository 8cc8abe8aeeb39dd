SELECT $figure(null_geo_zip_prefix) FROM dq_report
