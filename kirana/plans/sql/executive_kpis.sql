-- One-row net KPIs; returns are filtered out first.
, g AS (
    SELECT count(*) AS total_transactions,
           count(DISTINCT customer_key) AS unique_customers,
           count(DISTINCT store_key) AS active_stores,
           count(DISTINCT product_key) AS products_sold,
           sum(rev_c) AS rev_c, count(rev_c) AS rn, sum(profit_c) AS profit_c,
           sum(margin_c) AS mn, count(margin_c) AS md,
           CAST(sum(return_flag) AS BIGINT) AS total_returns
    FROM star WHERE return_flag = 0
)
SELECT total_transactions, unique_customers, active_stores, products_sold,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS total_gmv_crore,
       CAST(round(CAST(profit_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS total_profit_crore,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin_pct,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + 100 * rn) // nullif(200 * rn, 0)) AS DOUBLE) AS avg_basket_size,
       total_returns,
       CAST(sign(total_returns) * ((2 * abs(CAST(total_returns AS HUGEINT)) * 10000 + total_transactions) // nullif(2 * total_transactions, 0)) AS DOUBLE) / 100 AS return_rate_pct
FROM g
