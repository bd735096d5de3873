-- Versions, current versions and open-ended versions per tier.
SELECT loyalty_tier, count(*) AS customer_versions,
       count(*) FILTER (WHERE is_current = 1) AS current_customers,
       count(*) FILTER (WHERE scd_end_date = DATE '9999-12-31') AS active_records
FROM applied
GROUP BY loyalty_tier
ORDER BY customer_versions DESC
