-- Net festival-month against regular-month sales.
, g AS (
    SELECT is_festival_month, count(*) AS transactions, count(DISTINCT customer_key) AS unique_customers,
           sum(rev_c) AS rev_c, count(rev_c) AS rn, sum(margin_c) AS mn, count(margin_c) AS md,
           sum(disc_c) AS dn, count(disc_c) AS dd
    FROM star WHERE return_flag = 0
    GROUP BY is_festival_month
)
SELECT CASE WHEN is_festival_month = 1 THEN 'Festival Month' ELSE 'Regular Month' END AS period_type,
       transactions, unique_customers,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + 100 * rn) // nullif(200 * rn, 0)) AS DOUBLE) AS avg_basket_size,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       CAST(sign(dn) * ((2 * abs(dn) + dd) // nullif(2 * dd, 0)) AS DOUBLE) / 100 AS avg_discount
FROM g
ORDER BY is_festival_month DESC
