SELECT table_name, row_count FROM load_silver
