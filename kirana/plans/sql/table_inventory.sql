-- Row counts of the staging, dimension and fact tables of the default build.
SELECT 'stg_sales' AS table_name, 'Staging' AS layer, (SELECT count(*) FROM stg_sales) AS row_count
UNION ALL SELECT 'stg_customers', 'Staging', (SELECT count(*) FROM stg_customers)
UNION ALL SELECT 'stg_products', 'Staging', (SELECT count(*) FROM stg_products)
UNION ALL SELECT 'stg_stores', 'Staging', (SELECT count(*) FROM stg_stores)
UNION ALL SELECT 'dim_date', 'Dimension', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'dim_customer', 'Dimension', (SELECT count(*) FROM dim_customer_g)
UNION ALL SELECT 'dim_product', 'Dimension', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_store', 'Dimension', (SELECT count(*) FROM dim_store)
UNION ALL SELECT 'dim_promotion', 'Dimension', (SELECT count(*) FROM dim_promotion)
UNION ALL SELECT 'fact_sales', 'Facts', (SELECT count(*) FROM fact)
