-- Category view over all rows.
, g AS (
    SELECT category, subcategory, year, quarter, count(*) AS transactions,
           sum(rev_c) AS rev_c, sum(profit_c) AS profit_c, sum(margin_c) AS mn, count(margin_c) AS md
    FROM star
    GROUP BY category, subcategory, year, quarter
)
SELECT category, subcategory, year, quarter, transactions,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(round(CAST(profit_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS profit_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin_pct
FROM g
