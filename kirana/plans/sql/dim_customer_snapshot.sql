-- Every staged customer, uncleaned, with age, age group and one open version.
SELECT customer_key, customer_id, full_name, gender, age, age_group, city, state, pincode, loyalty_tier,
       income_bracket, registration_year, is_active, scd_start_date, DATE '9999-12-31' AS scd_end_date,
       1 AS is_current
FROM dim_customer_g
