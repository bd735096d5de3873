-- The customer dimension with the change feed applied.
SELECT customer_key, customer_id, full_name, gender, age, age_group, city, state, pincode, loyalty_tier,
       income_bracket, registration_year, is_active, scd_start_date, scd_end_date, is_current
FROM applied
