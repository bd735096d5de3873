-- Every staged store with its sales region (default East), keyed in natural-id order.
WITH r AS (
    SELECT s.src_store_id AS store_id, s.store_name, s.store_format, s.city, s.state, s.store_tier,
           CASE WHEN m.state IS NULL THEN 'East' ELSE m.region END AS region, s.area_sqft,
           CAST(year(s.opening_date) AS INTEGER) AS opening_year, s.staff_count, s.monthly_rent_lakh,
           s.has_parking, s.is_active, s.etl_load_date
    FROM stg_stores s LEFT JOIN region_map m ON s.state = m.state
)
SELECT row_number() OVER (ORDER BY store_id NULLS LAST, etl_load_date NULLS LAST, store_name NULLS LAST,
           store_format NULLS LAST, city NULLS LAST, state NULLS LAST, store_tier NULLS LAST, region NULLS LAST,
           area_sqft NULLS LAST, opening_year NULLS LAST, staff_count NULLS LAST, monthly_rent_lakh NULLS LAST,
           has_parking NULLS LAST, is_active NULLS LAST) AS store_key,
       store_id, store_name, store_format, city, state, store_tier, region, area_sqft, opening_year,
       staff_count, monthly_rent_lakh, has_parking, is_active
FROM r
