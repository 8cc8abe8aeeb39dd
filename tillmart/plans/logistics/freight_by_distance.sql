WITH trips AS (
    SELECT freight_value, delivery_days,
           sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2 AS h
    FROM silver_order_items JOIN order_terms USING (order_id)
    LEFT JOIN silver_sellers USING (seller_id)
    LEFT JOIN silver_customers USING (customer_id)
    LEFT JOIN zip_locations a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_locations b ON b.zip_code_prefix = customer_zip_code_prefix
    WHERE is_valid
)
SELECT (floor(2 * 6371 * atan2(sqrt(h), sqrt(abs(1 - h))) / 250) * 250)::INTEGER AS distance_from_km,
       count(*) AS units, coalesce(sum(freight_value), 0) AS freight, avg(delivery_days) AS avg_delivery_days
FROM trips GROUP BY 1
