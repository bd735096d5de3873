-- Net revenue per sale month, split by whether a sale arrived within two days of the month's end.
WITH net AS (
    SELECT strftime(sale_date, '%Y-%m') AS sale_month, gross_revenue AS revenue,
           coalesce(etl_load_date <= last_day(sale_date) + 2, false) AS on_time
    FROM stg_sales WHERE return_flag = 0
),
months AS (
    SELECT sale_month,
           CAST(coalesce(sum(revenue) FILTER (on_time), 0) AS DECIMAL(24, 2)) AS first_reported_revenue,
           count(*) FILTER (NOT on_time) AS late_rows,
           CAST(coalesce(sum(revenue) FILTER (NOT on_time), 0) AS DECIMAL(24, 2)) AS late_revenue,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(24, 2)) AS restated_revenue
    FROM net GROUP BY sale_month
)
SELECT *, 100 * CAST(late_revenue AS DOUBLE) / nullif(CAST(first_reported_revenue AS DOUBLE), 0) AS restatement_pct
FROM months ORDER BY sale_month NULLS LAST
