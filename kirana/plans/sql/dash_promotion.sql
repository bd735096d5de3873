-- Revenue, margin and rows per promotion and its listed discount, all rows.
, g AS (
    SELECT promotion_name, promo_discount_pct AS discount_pct, sum(rev_c) AS rev_c,
           sum(margin_c) AS mn, count(margin_c) AS md, count(*) AS txns
    FROM star
    GROUP BY promotion_name, promo_discount_pct
)
SELECT promotion_name, discount_pct,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       txns
FROM g
ORDER BY rev_c DESC NULLS LAST
