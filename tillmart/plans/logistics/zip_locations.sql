WITH usable(zip_code_prefix, lat, lng, state) AS (
    SELECT geolocation_zip_code_prefix, geolocation_lat::DOUBLE, geolocation_lng::DOUBLE, upper(geolocation_state)
    FROM silver_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
)
SELECT zip_code_prefix, count(*) AS points, median(lat) AS lat, median(lng) AS lng,
       first(state ORDER BY votes DESC, state) AS state_code
FROM (SELECT *, count(state) OVER (PARTITION BY zip_code_prefix, state) AS votes FROM usable)
GROUP BY zip_code_prefix
