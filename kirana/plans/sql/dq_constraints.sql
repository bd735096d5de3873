-- Key and not-null checks over the default star.
, fact_keyed AS (
    SELECT row_number() OVER (ORDER BY src_txn_id NULLS LAST) AS sales_key, * FROM fact
)
SELECT 'dim_date' AS table_name, 'pk_date_key' AS constraint_name,
       count(*) - count(DISTINCT date_key) AS violations FROM dim_date
UNION ALL SELECT 'dim_customer', 'pk_customer_key', count(*) - count(DISTINCT customer_key) FROM dim_customer_g
UNION ALL SELECT 'dim_product', 'pk_product_key', count(*) - count(DISTINCT product_key) FROM dim_product
UNION ALL SELECT 'dim_store', 'pk_store_key', count(*) - count(DISTINCT store_key) FROM dim_store
UNION ALL SELECT 'dim_promotion', 'pk_promotion_key', count(*) - count(DISTINCT promotion_key) FROM dim_promotion
UNION ALL SELECT 'fact_sales', 'pk_sales_key', count(*) - count(DISTINCT sales_key) FROM fact_keyed
UNION ALL SELECT 'fact_sales', 'fk_date_key', count(*) FROM fact f
    WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
UNION ALL SELECT 'fact_sales', 'fk_customer_key', count(*) FROM fact f
    WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer_g d WHERE d.customer_key = f.customer_key)
UNION ALL SELECT 'fact_sales', 'fk_product_key', count(*) FROM fact f
    WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key)
UNION ALL SELECT 'fact_sales', 'fk_store_key', count(*) FROM fact f
    WHERE f.store_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_key = f.store_key)
UNION ALL SELECT 'fact_sales', 'fk_promotion_key', count(*) FROM fact f
    WHERE f.promotion_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_promotion d WHERE d.promotion_key = f.promotion_key)
UNION ALL SELECT 'dim_date', 'nn_full_date', count(*) FILTER (WHERE full_date IS NULL) FROM dim_date
UNION ALL SELECT 'dim_customer', 'nn_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customer_g
UNION ALL SELECT 'dim_product', 'nn_product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_product
UNION ALL SELECT 'dim_store', 'nn_store_id', count(*) FILTER (WHERE store_id IS NULL) FROM dim_store
