-- Versions of each customer over the staged exports, a new one whenever an attribute differs.
, said AS (
    SELECT customer_id, etl_load_date AS day, scd_start_date AS registered,
           row(full_name, gender, age, age_group, city, state, pincode, loyalty_tier, income_bracket, registration_year, is_active) AS said, *
    FROM dim_customer_g WHERE customer_id IS NOT NULL AND etl_load_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, etl_load_date ORDER BY full_name DESC NULLS LAST, gender DESC NULLS LAST,
        age DESC NULLS LAST, age_group DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, pincode DESC NULLS LAST,
        loyalty_tier DESC NULLS LAST, income_bracket DESC NULLS LAST, registration_year DESC NULLS LAST, is_active DESC NULLS LAST,
        scd_start_date DESC NULLS LAST) = 1
), compared AS (
    SELECT *, row_number() OVER w AS place, lag(said) OVER w AS before FROM said WINDOW w AS (PARTITION BY customer_id ORDER BY day)
), versions AS (
    SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS closed
    FROM compared WHERE place = 1 OR said IS DISTINCT FROM before
)
SELECT row_number() OVER (ORDER BY day, customer_id) AS customer_key, customer_id, full_name, gender, age, age_group, city, state,
       pincode, loyalty_tier, income_bracket, registration_year, is_active,
       CASE WHEN place = 1 AND registered < day THEN registered ELSE day END AS scd_start_date,
       coalesce(closed, DATE '9999-12-31') AS scd_end_date, CAST(closed IS NULL AS INTEGER) AS is_current
FROM versions
