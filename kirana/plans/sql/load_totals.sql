-- Control totals of the default fact over all rows, 1 dp.
, g AS (SELECT sum(rev_c) AS rc, sum(profit_c) AS pc, sum(margin_c) AS mn, count(margin_c) AS md FROM star)
SELECT CAST(round(CAST(rc AS DECIMAL(38, 0)) * 0.000000001, 1) AS DOUBLE) AS gmv_crore,
       CAST(round(CAST(pc AS DECIMAL(38, 0)) * 0.000000001, 1) AS DOUBLE) AS profit_crore,
       CAST(sign(mn) * ((2 * abs(mn) + 10 * md) // nullif(20 * md, 0)) AS DOUBLE) / 10 AS avg_margin
FROM g
