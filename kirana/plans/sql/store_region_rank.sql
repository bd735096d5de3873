-- Net store performance by region, state, city, format, tier and hidden floor area.
, g AS (
    SELECT region, store_state AS state, store_city AS city, store_format, store_tier, area_sqft,
           count(*) AS transactions, count(DISTINCT customer_key) AS unique_customers,
           sum(rev_c) AS rev_c, sum(profit_c) AS profit_c,
           sum(margin_c) AS mn, count(margin_c) AS md
    FROM star WHERE return_flag = 0
    GROUP BY region, store_state, store_city, store_format, store_tier, area_sqft
)
SELECT region, state, city, store_format, store_tier, transactions, unique_customers,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(round(CAST(profit_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS profit_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin,
       CASE WHEN area_sqft <> 0 THEN
           CAST(sign(rev_c) * sign(area_sqft) * ((2 * abs(rev_c) + 100 * abs(area_sqft)) // (200 * abs(area_sqft))) AS DOUBLE)
       END AS revenue_per_sqft,
       CAST(rank() OVER (PARTITION BY region ORDER BY rev_c DESC NULLS LAST) AS INTEGER) AS rank_in_region
FROM g
ORDER BY region, rev_c DESC NULLS LAST
