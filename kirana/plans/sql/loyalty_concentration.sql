-- Each tier's share of net customers beside its share of net revenue.
, g AS (
    SELECT loyalty_tier, count(DISTINCT customer_key) AS customers, sum(rev_c) AS rev_c
    FROM star WHERE return_flag = 0
    GROUP BY loyalty_tier
), w AS (
    SELECT *, sum(customers) OVER () AS all_c, sum(rev_c) OVER () AS all_r FROM g
)
SELECT loyalty_tier, customers,
       CAST((2 * CAST(customers AS HUGEINT) * 10000 + all_c) // nullif(2 * all_c, 0) AS DOUBLE) / 100 AS customer_share_pct,
       CAST(sign(rev_c) * sign(all_r) * ((2 * abs(rev_c) * 10000 + abs(all_r)) // nullif(2 * abs(all_r), 0)) AS DOUBLE) / 100 AS revenue_share_pct
FROM w
ORDER BY revenue_share_pct DESC NULLS LAST
