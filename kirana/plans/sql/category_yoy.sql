-- Net yearly revenue per category with growth over the previous existing year.
, g AS (
    SELECT year, category,
           CAST(round(CAST(sum(rev_c) AS DECIMAL(38, 0)) * 0.000000001, 2) * 100 AS HUGEINT) AS cur_c,
           CAST(round(CAST(sum(profit_c) AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS profit_crore
    FROM star WHERE return_flag = 0
    GROUP BY year, category
), w AS (
    SELECT *, lag(cur_c) OVER (PARTITION BY category ORDER BY year) AS prev_c FROM g
)
SELECT year, category, CAST(cur_c AS DOUBLE) / 100 AS revenue_crore, profit_crore,
       CAST(prev_c AS DOUBLE) / 100 AS prev_year,
       CAST(sign(cur_c - prev_c) * sign(prev_c)
            * ((2 * abs(cur_c - prev_c) * 10000 + abs(prev_c)) // nullif(2 * abs(prev_c), 0)) AS DOUBLE) / 100 AS yoy_growth
FROM w
ORDER BY category, year
