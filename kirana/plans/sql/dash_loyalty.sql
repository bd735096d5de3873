-- Net customers, revenue and basket per loyalty tier.
, g AS (
    SELECT loyalty_tier, count(DISTINCT customer_key) AS customers, sum(rev_c) AS rev_c, count(rev_c) AS rn
    FROM star WHERE return_flag = 0
    GROUP BY loyalty_tier
)
SELECT loyalty_tier, customers,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + 100 * rn) // nullif(200 * rn, 0)) AS DOUBLE) AS avg_basket
FROM g
ORDER BY rev_c DESC NULLS LAST
