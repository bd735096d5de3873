-- Top 10 store groups (name, city, state, format) by net revenue.
, g AS (
    SELECT store_name, store_city AS city, store_state AS state, store_format,
           sum(rev_c) AS rev_c, count(DISTINCT customer_key) AS customers,
           sum(margin_c) AS mn, count(margin_c) AS md
    FROM star WHERE return_flag = 0
    GROUP BY store_name, store_city, store_state, store_format
)
SELECT store_name, city, state, store_format,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       customers,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       CAST(rank() OVER (ORDER BY rev_c DESC NULLS LAST) AS INTEGER) AS rank
FROM g
ORDER BY rev_c DESC NULLS LAST, store_name NULLS LAST, city NULLS LAST, state NULLS LAST, store_format NULLS LAST
LIMIT 10
