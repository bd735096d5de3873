-- Store view by store attributes and year over all rows.
, g AS (
    SELECT store_name, store_city AS city, store_state AS state, region, store_format, store_tier, year,
           count(*) AS transactions, sum(rev_c) AS rev_c, sum(profit_c) AS profit_c,
           sum(margin_c) AS mn, count(margin_c) AS md, count(DISTINCT customer_key) AS unique_customers
    FROM star
    GROUP BY store_name, store_city, store_state, region, store_format, store_tier, year
)
SELECT store_name, city, state, region, store_format, store_tier, year, transactions,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(round(CAST(profit_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS profit_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin_pct,
       unique_customers
FROM g
