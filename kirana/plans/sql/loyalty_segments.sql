-- Net customers, baskets, revenue and share by tier, age group and income bracket.
, g AS (
    SELECT loyalty_tier, age_group, income_bracket,
           count(DISTINCT customer_key) AS customers, count(*) AS transactions,
           sum(rev_c) AS rev_c, count(rev_c) AS rn, sum(margin_c) AS mn, count(margin_c) AS md
    FROM star WHERE return_flag = 0
    GROUP BY loyalty_tier, age_group, income_bracket
), w AS (
    SELECT *, sum(rev_c) OVER () AS tot,
           CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS rev_cr
    FROM g
)
SELECT loyalty_tier, age_group, income_bracket, customers, transactions,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + 100 * rn) // nullif(200 * rn, 0)) AS DOUBLE) AS avg_basket_size,
       rev_cr AS revenue_crore,
       rev_cr / customers AS revenue_per_customer_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       CAST(sign(rev_c) * sign(tot) * ((2 * abs(rev_c) * 10000 + abs(tot)) // nullif(2 * abs(tot), 0)) AS DOUBLE) / 100 AS revenue_share_pct
FROM w
ORDER BY rev_c DESC NULLS LAST
