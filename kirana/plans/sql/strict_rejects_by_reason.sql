-- Staged sales by the first reason the strict load (run date 2025-01-01) drops them.
WITH cust AS (SELECT DISTINCT src_customer_id AS id FROM stg_customers
              WHERE is_active = 1 AND full_name IS NOT NULL AND src_customer_id IS NOT NULL),
prod AS (SELECT DISTINCT src_product_id AS id FROM stg_products
         WHERE is_active = 1 AND product_name IS NOT NULL AND src_product_id IS NOT NULL),
stor AS (SELECT DISTINCT src_store_id AS id FROM stg_stores WHERE src_store_id IS NOT NULL),
prom AS (SELECT DISTINCT promotion_name AS id FROM promotions),
labelled AS (
    SELECT CASE
        WHEN s.gross_revenue IS NULL OR s.gross_revenue <= 0 THEN 'bad_revenue'
        WHEN s.quantity IS NULL OR s.quantity <= 0 THEN 'bad_quantity'
        WHEN s.sale_date IS NULL OR s.sale_date < DATE '2020-01-01' OR s.sale_date > DATE '2024-12-31' THEN 'unknown_date'
        WHEN c.id IS NULL THEN 'unknown_customer'
        WHEN p.id IS NULL THEN 'unknown_product'
        WHEN st.id IS NULL THEN 'unknown_store'
        WHEN pr.id IS NULL THEN 'unknown_promotion'
        ELSE 'loaded' END AS reason
    FROM stg_sales s
    LEFT JOIN cust c ON s.src_customer_id = c.id
    LEFT JOIN prod p ON s.src_product_id = p.id
    LEFT JOIN stor st ON s.src_store_id = st.id
    LEFT JOIN prom pr ON s.promotion_name = pr.id
)
SELECT reason, count(*) AS staged_rows FROM labelled GROUP BY reason
