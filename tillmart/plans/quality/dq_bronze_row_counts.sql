SELECT 'raw_' || table_name AS table_name, raw_rows AS row_count FROM load_silver
