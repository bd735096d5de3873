-- Net revenue, margin and rows per price band.
, g AS (
    SELECT price_band, sum(rev_c) AS rev_c, sum(margin_c) AS mn, count(margin_c) AS md, count(*) AS txns
    FROM star WHERE return_flag = 0
    GROUP BY price_band
)
SELECT price_band,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       txns
FROM g
ORDER BY rev_c DESC NULLS LAST
