-- Nulls in the staged sales id, revenue and date and in the staged customer id.
SELECT 'stg_sales' AS table_name, 'src_txn_id' AS column_name, count(*) FILTER (WHERE src_txn_id IS NULL) AS null_count FROM stg_sales
UNION ALL
SELECT 'stg_sales', 'gross_revenue', count(*) FILTER (WHERE gross_revenue IS NULL) FROM stg_sales
UNION ALL
SELECT 'stg_sales', 'sale_date', count(*) FILTER (WHERE sale_date IS NULL) FROM stg_sales
UNION ALL
SELECT 'stg_customers', 'src_customer_id', count(*) FILTER (WHERE src_customer_id IS NULL) FROM stg_customers
