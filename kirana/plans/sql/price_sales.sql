-- Each staged sale priced from its product's latest listing and its promotion's first listing.
WITH p AS (
    SELECT src_product_id, mrp, standard_cost,
           row_number() OVER (PARTITION BY src_product_id
                              ORDER BY etl_load_date DESC NULLS LAST, mrp DESC NULLS LAST,
                                       standard_cost DESC NULLS LAST) AS rn
    FROM stg_products WHERE src_product_id IS NOT NULL
), pr AS (
    SELECT promotion_name, arg_min(discount_pct, seq) AS disc FROM promotions GROUP BY promotion_name
), priced AS (
    SELECT s.src_txn_id, pr.disc AS discount_pct,
           CAST(round(p.mrp * (100 - pr.disc) * 0.01, 2) AS DECIMAL(12, 2)) AS unit_price,
           s.quantity, p.standard_cost AS unit_cost
    FROM stg_sales s
    LEFT JOIN p ON s.src_product_id = p.src_product_id AND p.rn = 1
    LEFT JOIN pr ON s.promotion_name = pr.promotion_name
)
SELECT src_txn_id, discount_pct, unit_price,
       CAST(unit_price * quantity AS DECIMAL(14, 2)) AS gross_revenue,
       CAST(unit_cost * quantity AS DECIMAL(14, 2)) AS standard_cost,
       CAST(unit_price * quantity - unit_cost * quantity AS DECIMAL(14, 2)) AS gross_profit
FROM priced
