-- Top 10 individual stores by net revenue, one row per store key.
, g AS (
    SELECT store_key, store_id, store_name, store_city AS city,
           sum(rev_c) AS rev_c, count(DISTINCT customer_key) AS customers,
           sum(margin_c) AS mn, count(margin_c) AS md
    FROM star WHERE return_flag = 0
    GROUP BY store_key, store_id, store_name, store_city
)
SELECT store_key, store_id, store_name, city,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       customers,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       CAST(rank() OVER (ORDER BY rev_c DESC NULLS LAST) AS INTEGER) AS rank
FROM g
ORDER BY rev_c DESC NULLS LAST, store_key
LIMIT 10
