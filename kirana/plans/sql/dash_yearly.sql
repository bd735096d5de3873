-- Net revenue, profit, margin and customers per year.
, g AS (
    SELECT year, sum(rev_c) AS rev_c, sum(profit_c) AS profit_c, sum(margin_c) AS mn, count(margin_c) AS md,
           count(DISTINCT customer_key) AS customers
    FROM star WHERE return_flag = 0
    GROUP BY year
)
SELECT year,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(round(CAST(profit_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS profit_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       customers
FROM g
ORDER BY year
