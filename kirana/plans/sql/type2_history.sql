-- The change feed applied to the default customer dimension as type-2 history,
-- continuing the default star's expressions.
, hist_base AS (
    SELECT customer_key, customer_id, full_name, gender, age, age_group, city, state, pincode, loyalty_tier,
           income_bracket, registration_year, is_active, scd_start_date
    FROM dim_customer_g
),
hist_cur AS (
    SELECT b.* FROM hist_base b
    JOIN (SELECT customer_id, max(customer_key) AS ck FROM hist_base WHERE customer_id IS NOT NULL GROUP BY 1) c
      ON b.customer_key = c.ck
),
hist_day AS (
    SELECT customer_id, effective_date, arg_max_null(loyalty_tier, seq) AS new_tier
    FROM customer_changes WHERE customer_id IS NOT NULL AND effective_date IS NOT NULL
    GROUP BY customer_id, effective_date
),
hist_matched AS (
    SELECT d.customer_id, d.effective_date, d.new_tier, c.customer_key AS cur_key, c.loyalty_tier AS cur_tier,
           c.scd_start_date AS cur_start, c.full_name, c.gender, c.age, c.age_group, c.city, c.state, c.pincode,
           c.income_bracket, c.registration_year, c.is_active
    FROM hist_day d JOIN hist_cur c ON d.customer_id = c.customer_id
),
hist_accepted AS (
    SELECT * FROM hist_matched WHERE NOT coalesce(effective_date <= cur_start, false)
),
hist_lagged AS (
    SELECT *, struct_extract(coalesce(lag({'t': new_tier}) OVER (PARTITION BY customer_id ORDER BY effective_date),
                                      {'t': cur_tier}), 't') AS prev_tier
    FROM hist_accepted
),
hist_kept AS (SELECT * FROM hist_lagged WHERE new_tier IS DISTINCT FROM prev_tier),
hist_versions AS (
    SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS nxt FROM hist_kept
),
hist_closers AS (SELECT cur_key, min(effective_date) AS close_date FROM hist_kept GROUP BY cur_key),
applied AS (
    SELECT b.customer_key, b.customer_id, b.full_name, b.gender, b.age, b.age_group, b.city, b.state, b.pincode,
           b.loyalty_tier, b.income_bracket, b.registration_year, b.is_active, b.scd_start_date,
           CASE WHEN cl.cur_key IS NULL THEN DATE '9999-12-31' ELSE cl.close_date END AS scd_end_date,
           CASE WHEN cl.cur_key IS NULL THEN 1 ELSE 0 END AS is_current
    FROM hist_base b LEFT JOIN hist_closers cl ON b.customer_key = cl.cur_key
    UNION ALL
    SELECT (SELECT max(customer_key) FROM hist_base) + row_number() OVER (ORDER BY customer_id, effective_date),
           customer_id, full_name, gender, age, age_group, city, state, pincode, new_tier, income_bracket,
           registration_year, is_active, effective_date, coalesce(nxt, DATE '9999-12-31'),
           CASE WHEN nxt IS NULL THEN 1 ELSE 0 END
    FROM hist_versions
)
