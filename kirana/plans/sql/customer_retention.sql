-- Of the customers who first bought in a quarter, how many buy in each later one.
WITH bought AS (
    SELECT src_customer_id AS customer, year(sale_date) * 4 + quarter(sale_date) - 1 AS q, gross_revenue
    FROM stg_sales WHERE return_flag = 0 AND src_customer_id IS NOT NULL AND sale_date IS NOT NULL
), cohorts AS (SELECT customer, min(q) AS cohort FROM bought GROUP BY customer),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort)
SELECT CAST(cohort // 4 AS INTEGER) AS cohort_year, 'Q' || (cohort % 4 + 1) AS cohort_quarter,
       CAST(q - cohort AS INTEGER) AS quarters_since, any_value(sizes.customers) AS cohort_customers,
       count(DISTINCT customer) AS active_customers,
       100.0 * count(DISTINCT customer) / any_value(sizes.customers) AS retention_pct,
       CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(24, 2)) AS revenue
FROM bought JOIN cohorts USING (customer) JOIN sizes USING (cohort) GROUP BY cohort, q
