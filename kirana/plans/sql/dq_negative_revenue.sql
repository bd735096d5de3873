-- Staged sales with revenue below zero.
SELECT count(*) FILTER (WHERE gross_revenue < 0) AS negative_revenue_count FROM stg_sales
