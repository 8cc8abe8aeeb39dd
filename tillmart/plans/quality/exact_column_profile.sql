SELECT 'raw_' || table_name AS table_name, column_name, count(*) FILTER (is_real) AS row_count,
       count(*) FILTER (is_real AND value IS NULL) AS null_rows, count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       max(length(value))::INTEGER AS longest, count(DISTINCT value) AS distinct_values
FROM raw_cells GROUP BY ALL
