-- One-row net KPIs.
, g AS (
    SELECT count(*) AS txns, count(DISTINCT customer_key) AS customers,
           sum(rev_c) AS rev_c, count(rev_c) AS rn, sum(profit_c) AS profit_c,
           sum(margin_c) AS mn, count(margin_c) AS md, CAST(sum(return_flag) AS HUGEINT) AS rf
    FROM star WHERE return_flag = 0
)
SELECT txns, customers,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS gmv_crore,
       CAST(round(CAST(profit_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS profit_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + 100 * rn) // nullif(200 * rn, 0)) AS DOUBLE) AS avg_basket, CAST(sign(rf) * ((2 * abs(rf) * 10000 + txns) // nullif(2 * txns, 0)) AS DOUBLE) / 100 AS return_rate
FROM g
