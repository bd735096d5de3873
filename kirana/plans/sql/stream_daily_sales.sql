-- The daily sales view after the whole staged sales stream has arrived.
, g AS (
    SELECT full_date, year, month_name, quarter, is_weekend, is_festival_month,
           count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold,
           sum(rev_c) AS rev_c, sum(profit_c) AS profit_c, sum(margin_c) AS mn, count(margin_c) AS md,
           CAST(sum(return_flag) AS BIGINT) AS returns
    FROM star
    GROUP BY full_date, year, month_name, quarter, is_weekend, is_festival_month
)
SELECT full_date, year, month_name, quarter, is_weekend, is_festival_month, transactions, units_sold,
       CAST(rev_c AS DOUBLE) / 100 AS gross_revenue, CAST(profit_c AS DOUBLE) / 100 AS gross_profit,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin_pct,
       returns
FROM g
