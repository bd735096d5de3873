-- Net revenue by year, quarter and category with the share of the year.
, g AS (
    SELECT year, quarter, category,
           count(*) AS transactions,
           CAST(sum(quantity) AS BIGINT) AS units_sold,
           sum(rev_c) AS rev_c, sum(profit_c) AS profit_c,
           sum(margin_c) AS margin_n, count(margin_c) AS margin_d
    FROM star WHERE return_flag = 0
    GROUP BY year, quarter, category
), w AS (
    SELECT *, sum(rev_c) OVER (PARTITION BY year) AS year_c FROM g
)
SELECT year, quarter, category, transactions, units_sold,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(round(CAST(profit_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS profit_crore,
       CAST(sign(margin_n) * ((2 * abs(margin_n) + margin_d) // (2 * margin_d)) AS DOUBLE) / 100 AS avg_margin_pct,
       CAST(sign(rev_c) * ((2 * abs(rev_c) * 10000 + year_c) // (2 * year_c)) AS DOUBLE) / 100 AS revenue_share_pct
FROM w
ORDER BY year, quarter, rev_c DESC
