-- Net revenue by region and store format, ranked over all groups.
, g AS (
    SELECT region, store_format, count(DISTINCT store_key) AS stores, sum(rev_c) AS rev_c,
           sum(margin_c) AS mn, count(margin_c) AS md
    FROM star WHERE return_flag = 0
    GROUP BY region, store_format
)
SELECT region, store_format, stores,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       CAST(rank() OVER (ORDER BY rev_c DESC NULLS LAST) AS INTEGER) AS rank
FROM g
ORDER BY rev_c DESC NULLS LAST
