-- Every version with how many versions its customer has (null ids count as one customer).
SELECT customer_id, full_name, loyalty_tier, scd_start_date, scd_end_date, is_current,
       count(*) OVER (PARTITION BY customer_id) AS version_count
FROM applied
ORDER BY customer_id, scd_start_date
