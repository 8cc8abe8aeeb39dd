WITH outcomes AS (
    SELECT table_name, column_name, value, count(*) FILTER (is_real) AS n, $text(value) IS NULL AS missing,
           CASE kind WHEN 'int' THEN $int(value) IS NOT NULL
                     WHEN 'byte' THEN $byte(value) IS NOT NULL
                     WHEN 'money' THEN $money(value) IS NOT NULL
                     WHEN 'degrees' THEN $degrees(value) IS NOT NULL
                     WHEN 'date' THEN $date(value) IS NOT NULL
                     WHEN 'time' THEN $time(value) IS NOT NULL END AS converted
    FROM raw_cells WHERE kind NOT IN ('id', 'text') GROUP BY table_name, column_name, kind, value
)
SELECT table_name, column_name, sum(n * missing::INTEGER)::BIGINT AS missing_rows,
       sum(n * converted::INTEGER)::BIGINT AS converted_rows,
       sum(n * (NOT missing AND NOT converted)::INTEGER)::BIGINT AS failed_rows,
       first(value ORDER BY n DESC, value) FILTER (NOT missing AND NOT converted) AS top_failure
FROM outcomes GROUP BY table_name, column_name
