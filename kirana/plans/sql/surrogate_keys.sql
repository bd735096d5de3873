-- Gapless customer keys in natural-key order.
SELECT row_number() OVER (ORDER BY src_customer_id NULLS LAST, etl_load_date NULLS LAST) AS customer_key,
       src_customer_id, etl_load_date
FROM stg_customers
