-- Price band and category performance over all rows.
, g AS (
    SELECT price_band, category, count(*) AS transactions,
           sum(rev_c) AS rev_c, count(rev_c) AS rn, sum(margin_c) AS mn, count(margin_c) AS md,
           CAST(sum(return_flag) AS HUGEINT) AS rf
    FROM star
    GROUP BY price_band, category
)
SELECT price_band, category, transactions,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + 100 * rn) // nullif(200 * rn, 0)) AS DOUBLE) AS avg_revenue,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       CAST(sign(rf) * ((2 * abs(rf) * 10000 + transactions) // (2 * transactions)) AS DOUBLE) / 100 AS return_rate
FROM g
ORDER BY price_band, rev_c DESC NULLS LAST
