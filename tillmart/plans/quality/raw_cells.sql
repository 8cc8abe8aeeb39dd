-- Every value of every raw table as a row. Each table also gives one row that is not real, so that the
-- columns of an empty table still appear.
WITH padded AS (
    SELECT 'customers' AS table_name, * FROM (SELECT *, true AS is_real FROM raw_customers UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (is_real)))
    UNION ALL SELECT 'sellers', * FROM (SELECT *, true AS is_real FROM raw_sellers UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (is_real)))
    UNION ALL SELECT 'products', * FROM (SELECT *, true AS is_real FROM raw_products UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (is_real)))
    UNION ALL SELECT 'category_translation', *
    FROM (SELECT *, true AS is_real FROM raw_category_translation UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (is_real)))
    UNION ALL SELECT 'orders', * FROM (SELECT *, true AS is_real FROM raw_orders UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (is_real)))
    UNION ALL SELECT 'order_items', *
    FROM (SELECT *, true AS is_real FROM raw_order_items UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (is_real)))
    UNION ALL SELECT 'order_payments', *
    FROM (SELECT *, true AS is_real FROM raw_order_payments UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (is_real)))
    UNION ALL SELECT 'order_reviews', *
    FROM (SELECT *, true AS is_real FROM raw_order_reviews UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (is_real)))
    UNION ALL SELECT 'geolocation', *
    FROM (SELECT *, true AS is_real FROM raw_geolocation UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (is_real)))
)
SELECT *,
       CASE WHEN column_name SIMILAR TO '.*_(prefix|lenght|qty|g|cm|sequential|installments)|order_item_id' THEN 'int'
            WHEN column_name SIMILAR TO '.*_id' THEN 'id'
            WHEN column_name SIMILAR TO 'price|.*_value' THEN 'money'
            WHEN column_name SIMILAR TO '.*_(lat|lng)' THEN 'degrees'
            WHEN column_name = 'review_score' THEN 'byte'
            WHEN column_name = 'order_estimated_delivery_date' THEN 'date'
            WHEN column_name SIMILAR TO '.*_(timestamp|at|date)' THEN 'time'
            ELSE 'text' END AS kind
FROM padded
