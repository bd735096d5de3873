-- Cleaned product dimension: active, named products with trimmed text.
WITH r AS (
    SELECT src_product_id AS product_id,
           trim(product_name, ' ' || chr(9) || chr(160)) AS product_name,
           trim(category, ' ' || chr(9) || chr(160)) AS category,
           trim(subcategory, ' ' || chr(9) || chr(160)) AS subcategory,
           trim(brand, ' ' || chr(9) || chr(160)) AS brand,
           mrp, standard_cost,
           CASE WHEN mrp <> 0 THEN CAST(
               sign(CAST((mrp - standard_cost) * 100 AS HUGEINT)) * sign(CAST(mrp * 100 AS HUGEINT))
               * ((2 * abs(CAST((mrp - standard_cost) * 100 AS HUGEINT)) * 10000 + abs(CAST(mrp * 100 AS HUGEINT)))
                  // (2 * abs(CAST(mrp * 100 AS HUGEINT)))) AS DECIMAL(18, 0)) * 0.01 END AS margin_raw,
           CASE WHEN mrp < 500 THEN 'Budget' WHEN mrp < 5000 THEN 'Mid-Range'
                WHEN mrp < 25000 THEN 'Premium' ELSE 'Luxury' END AS price_band,
           is_perishable, is_active, CAST(year(launch_date) AS INTEGER) AS launch_year, etl_load_date
    FROM stg_products
    WHERE is_active = 1 AND product_name IS NOT NULL
)
SELECT row_number() OVER (ORDER BY product_id NULLS LAST, etl_load_date NULLS LAST, product_name NULLS LAST,
           category NULLS LAST, subcategory NULLS LAST, brand NULLS LAST, mrp NULLS LAST,
           standard_cost NULLS LAST, price_band NULLS LAST, is_perishable NULLS LAST, is_active NULLS LAST,
           launch_year NULLS LAST) AS product_key,
       product_id, product_name, category, subcategory, brand, mrp, standard_cost,
       CASE WHEN abs(margin_raw) < 10000 THEN CAST(margin_raw AS DECIMAL(6, 2)) END AS standard_margin_pct,
       price_band, is_perishable, is_active, launch_year
FROM r
