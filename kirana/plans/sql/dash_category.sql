-- Revenue, margin and return rate per category over all rows.
, g AS (
    SELECT category, count(*) AS n, sum(rev_c) AS rev_c, sum(margin_c) AS mn, count(margin_c) AS md,
           CAST(sum(return_flag) AS HUGEINT) AS rf
    FROM star
    GROUP BY category
)
SELECT category,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       CAST(sign(rf) * ((2 * abs(rf) * 10000 + n) // (2 * n)) AS DOUBLE) / 100 AS return_rate
FROM g
ORDER BY rev_c DESC NULLS LAST
