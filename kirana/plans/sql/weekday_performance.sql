-- Net performance per day of the week, ranked by revenue.
, g AS (
    SELECT day_of_week, is_weekend, count(*) AS transactions,
           sum(rev_c) AS rev_c, count(rev_c) AS rn, sum(margin_c) AS mn, count(margin_c) AS md
    FROM star WHERE return_flag = 0
    GROUP BY day_of_week, is_weekend
)
SELECT day_of_week, is_weekend, transactions,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + 100 * rn) // nullif(200 * rn, 0)) AS DOUBLE) AS avg_basket_size,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       CAST(rank() OVER (ORDER BY rev_c DESC NULLS LAST) AS INTEGER) AS day_rank
FROM g
ORDER BY rev_c DESC NULLS LAST
