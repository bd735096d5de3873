-- Each tier's share of the rounded net tier revenues.
, g AS (
    SELECT loyalty_tier,
           CAST(round(CAST(sum(rev_c) AS DECIMAL(38, 0)) * 0.000000001, 2) * 100 AS HUGEINT) AS rc
    FROM star WHERE return_flag = 0
    GROUP BY loyalty_tier
), w AS (SELECT *, sum(rc) OVER () AS tot FROM g)
SELECT loyalty_tier, CAST(rc AS DOUBLE) / 100 AS revenue_crore,
       CAST(sign(rc) * sign(tot) * ((2 * abs(rc) * 1000 + abs(tot)) // nullif(2 * abs(tot), 0)) AS DOUBLE) / 10 AS share_pct
FROM w
