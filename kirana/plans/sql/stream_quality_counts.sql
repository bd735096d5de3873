-- Data-quality counts per arrival day of the staged sales.
SELECT etl_load_date, count(*) AS rows,
       count(*) FILTER (WHERE gross_revenue IS NULL) AS null_revenue,
       count(*) FILTER (WHERE gross_revenue < 0) AS negative_revenue,
       count(*) FILTER (WHERE src_customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (WHERE quantity <= 0) AS zero_quantity,
       count(*) FILTER (WHERE sale_date < DATE '2020-01-01' OR sale_date > DATE '2024-12-31') AS out_of_range,
       count(*) FILTER (WHERE sale_date IS NULL) AS null_sale_date
FROM stg_sales
GROUP BY etl_load_date
