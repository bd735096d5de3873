-- Net sales of the strict star with their attributes, continued by the queries that read strict_sales.
, strict_customer AS (
    SELECT row_number() OVER () AS key, customer_id FROM dim_customer_g
    WHERE is_active = 1 AND full_name IS NOT NULL AND customer_id IS NOT NULL
), strict_sales AS (
    SELECT d.year, d.quarter, st.region, st.state, trim(p.category, ' ' || chr(9) || chr(160)) AS category,
           trim(p.subcategory, ' ' || chr(9) || chr(160)) AS subcategory, c.key AS customer_key, s.gross_revenue, s.gross_profit
    FROM stg_sales s
    JOIN dim_date d ON s.sale_date = d.full_date
    JOIN strict_customer c ON s.src_customer_id = c.customer_id
    JOIN dim_product p ON s.src_product_id = p.product_id AND p.is_active = 1 AND p.product_name IS NOT NULL
    JOIN dim_store st ON s.src_store_id = st.store_id
    JOIN dim_promotion pr ON s.promotion_name = pr.promotion_name
    WHERE s.gross_revenue > 0 AND s.quantity > 0 AND s.return_flag = 0
)
