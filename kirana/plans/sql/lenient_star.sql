-- The default star written in DuckDB SQL over the staging tables, as common
-- table expressions that each report's test query continues.  Rounding is
-- done on exact integers: rnd(N / D) half away from zero is
-- sign(N) * ((2 * |N| + D) // (2 * D)).
WITH
cal AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d)
),
dim_date AS (
    SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key,
           full_date,
           CAST(year(full_date) AS INTEGER) AS year,
           'Q' || CAST(quarter(full_date) AS VARCHAR) AS quarter,
           CAST(month(full_date) AS INTEGER) AS month_num,
           strftime(full_date, '%B') AS month_name,
           strftime(full_date, '%Y-%m') AS year_month,
           strftime(full_date, '%A') AS day_of_week,
           CASE WHEN isodow(full_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
           CASE WHEN month(full_date) IN (10, 11) THEN 1 ELSE 0 END AS is_festival_month
    FROM cal
),
customer_rows AS (
    SELECT src_customer_id AS customer_id, full_name, gender,
           CAST(floor(date_diff('day', dob, DATE '2024-12-31') / 365.0) AS INTEGER) AS age,
           city, state, pincode, loyalty_tier,
           annual_income_bracket AS income_bracket,
           CAST(year(registration_date) AS INTEGER) AS registration_year,
           is_active, registration_date AS scd_start_date, etl_load_date
    FROM stg_customers
),
customer_banded AS (
    SELECT *,
           CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
                WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_group
    FROM customer_rows
),
dim_customer_g AS (
    SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, etl_load_date NULLS LAST,
               full_name NULLS LAST, gender NULLS LAST, age NULLS LAST, age_group NULLS LAST,
               city NULLS LAST, state NULLS LAST, pincode NULLS LAST, loyalty_tier NULLS LAST,
               income_bracket NULLS LAST, registration_year NULLS LAST, is_active NULLS LAST,
               scd_start_date NULLS LAST) AS customer_key, *
    FROM customer_banded
),
dim_customer AS (SELECT * FROM dim_customer_g),
product_rows AS (
    SELECT src_product_id AS product_id, product_name, category, subcategory, brand, mrp, standard_cost,
           CASE WHEN mrp < 500 THEN 'Budget' WHEN mrp < 5000 THEN 'Mid-Range'
                WHEN mrp < 25000 THEN 'Premium' ELSE 'Luxury' END AS price_band,
           is_perishable, is_active, CAST(year(launch_date) AS INTEGER) AS launch_year, etl_load_date
    FROM stg_products
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY product_id NULLS LAST, etl_load_date NULLS LAST,
               product_name NULLS LAST, category NULLS LAST, subcategory NULLS LAST, brand NULLS LAST,
               mrp NULLS LAST, standard_cost NULLS LAST, price_band NULLS LAST,
               is_perishable NULLS LAST, is_active NULLS LAST, launch_year NULLS LAST) AS product_key, *
    FROM product_rows
),
store_rows AS (
    SELECT s.src_store_id AS store_id, s.store_name, s.store_format, s.city, s.state, s.store_tier,
           CASE WHEN m.state IS NULL THEN 'East' ELSE m.region END AS region, s.area_sqft,
           CAST(year(s.opening_date) AS INTEGER) AS opening_year, s.staff_count, s.monthly_rent_lakh,
           s.has_parking, s.is_active, s.etl_load_date
    FROM stg_stores s LEFT JOIN region_map m ON s.state = m.state
),
dim_store AS (
    SELECT row_number() OVER (ORDER BY store_id NULLS LAST, etl_load_date NULLS LAST,
               store_name NULLS LAST, store_format NULLS LAST, city NULLS LAST, state NULLS LAST,
               store_tier NULLS LAST, region NULLS LAST, area_sqft NULLS LAST, opening_year NULLS LAST,
               staff_count NULLS LAST, monthly_rent_lakh NULLS LAST, has_parking NULLS LAST,
               is_active NULLS LAST) AS store_key, *
    FROM store_rows
),
promo_first AS (
    SELECT promotion_name, min(seq) AS first_seq,
           arg_min(promotion_type, seq) AS promotion_type,
           arg_min(discount_pct, seq) AS discount_pct
    FROM promotions GROUP BY promotion_name
),
dim_promotion AS (
    SELECT row_number() OVER (ORDER BY first_seq, promotion_name) AS promotion_key,
           promotion_name, promotion_type, discount_pct
    FROM promo_first
),
cust_lk AS (SELECT customer_id, max(customer_key) AS customer_key FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 1),
prod_lk AS (SELECT product_id, max(product_key) AS product_key FROM dim_product WHERE product_id IS NOT NULL GROUP BY 1),
store_lk AS (SELECT store_id, max(store_key) AS store_key FROM dim_store WHERE store_id IS NOT NULL GROUP BY 1),
fact AS (
    SELECT s.src_txn_id, s.sale_date, s.quantity, s.discount_pct, s.gross_revenue, s.gross_profit,
           s.return_flag,
           CASE WHEN s.sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
                THEN CAST(strftime(s.sale_date, '%Y%m%d') AS INTEGER) ELSE 20200101 END AS date_key,
           coalesce(cl.customer_key, 1) AS customer_key,
           coalesce(pl.product_key, 1) AS product_key,
           coalesce(sl.store_key, 1) AS store_key,
           coalesce(dp.promotion_key, 1) AS promotion_key,
           CASE WHEN s.gross_revenue > 0 THEN
               CAST(sign(CAST(s.gross_profit * 100 AS HUGEINT))
                    * ((2 * abs(CAST(s.gross_profit * 100 AS HUGEINT)) * 10000 + CAST(s.gross_revenue * 100 AS HUGEINT))
                       // (2 * CAST(s.gross_revenue * 100 AS HUGEINT))) AS DECIMAL(18, 0)) * 0.01
           ELSE 0 END AS profit_margin_pct,
           'BATCH_' || coalesce(strftime(s.sale_date, '%Y-%m'), '') AS etl_batch_id
    FROM stg_sales s
    LEFT JOIN cust_lk cl ON s.src_customer_id = cl.customer_id
    LEFT JOIN prod_lk pl ON s.src_product_id = pl.product_id
    LEFT JOIN store_lk sl ON s.src_store_id = sl.store_id
    LEFT JOIN dim_promotion dp ON s.promotion_name = dp.promotion_name
),
star AS (
    SELECT f.*,
           d.full_date, d.year, d.quarter, d.month_num, d.month_name, d.year_month, d.day_of_week,
           d.is_weekend, d.is_festival_month,
           c.loyalty_tier, c.age_group, c.income_bracket,
           p.category, p.subcategory, p.price_band,
           st.store_name, st.store_format, st.city AS store_city, st.state AS store_state,
           st.store_tier, st.region, st.area_sqft, st.store_id,
           pr.promotion_name, pr.promotion_type, pr.discount_pct AS promo_discount_pct,
           CAST(f.gross_revenue * 100 AS HUGEINT) AS rev_c,
           CAST(f.gross_profit * 100 AS HUGEINT) AS profit_c,
           CAST(f.profit_margin_pct * 100 AS HUGEINT) AS margin_c,
           CAST(f.discount_pct * 100 AS HUGEINT) AS disc_c
    FROM fact f
    LEFT JOIN dim_date d ON f.date_key = d.date_key
    LEFT JOIN dim_customer_g c ON f.customer_key = c.customer_key
    LEFT JOIN dim_product p ON f.product_key = p.product_key
    LEFT JOIN dim_store st ON f.store_key = st.store_key
    LEFT JOIN dim_promotion pr ON f.promotion_key = pr.promotion_key
)
