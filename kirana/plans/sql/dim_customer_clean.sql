-- Cleaned customer dimension for run date 2025-01-01.
WITH r AS (
    SELECT src_customer_id AS customer_id,
           trim(full_name, ' ' || chr(9) || chr(160)) AS full_name,
           upper(gender) AS gender,
           CAST(year(DATE '2025-01-01') - year(dob) AS INTEGER) AS age,
           trim(city, ' ' || chr(9) || chr(160)) AS city,
           trim(state, ' ' || chr(9) || chr(160)) AS state,
           pincode, coalesce(loyalty_tier, 'Bronze') AS loyalty_tier,
           coalesce(annual_income_bracket, 'Unknown') AS income_bracket,
           CAST(year(registration_date) AS INTEGER) AS registration_year, is_active,
           registration_date AS scd_start_date, etl_load_date
    FROM stg_customers
    WHERE is_active = 1 AND full_name IS NOT NULL AND src_customer_id IS NOT NULL
), b AS (
    SELECT *, CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
                   WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_group
    FROM r
)
SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, etl_load_date NULLS LAST, full_name NULLS LAST,
           gender NULLS LAST, age NULLS LAST, age_group NULLS LAST, city NULLS LAST, state NULLS LAST,
           pincode NULLS LAST, loyalty_tier NULLS LAST, income_bracket NULLS LAST,
           registration_year NULLS LAST, is_active NULLS LAST, scd_start_date NULLS LAST) AS customer_key,
       customer_id, full_name, gender, age, age_group, city, state, pincode, loyalty_tier, income_bracket,
       registration_year, is_active, scd_start_date, DATE '9999-12-31' AS scd_end_date, 1 AS is_current
FROM b
