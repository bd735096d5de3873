-- Net revenue, margin and store count per region.
, g AS (
    SELECT region, sum(rev_c) AS rev_c, sum(margin_c) AS mn, count(margin_c) AS md,
           count(DISTINCT store_key) AS stores
    FROM star WHERE return_flag = 0
    GROUP BY region
)
SELECT region,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       stores
FROM g
ORDER BY rev_c DESC NULLS LAST
