-- Staged sales whose customer id matches no staged customer.
SELECT count(*) AS orphan_sales
FROM stg_sales s
WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.src_customer_id = s.src_customer_id)
