-- Net monthly revenue with a three-month moving average and a calendar year-to-date total.
, g AS (
    SELECT year_month, year, month_num,
           CAST(round(CAST(sum(rev_c) AS DECIMAL(38, 0)) * 0.000000001, 3) * 1000 AS HUGEINT) AS mv
    FROM star WHERE return_flag = 0
    GROUP BY year_month, year, month_num
), w AS (
    SELECT year_month, mv,
           sum(mv) OVER (ORDER BY year, month_num ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rs,
           count(mv) OVER (ORDER BY year, month_num ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rc,
           sum(mv) OVER (PARTITION BY year ORDER BY month_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
    FROM g
)
SELECT year_month,
       CAST(mv AS DOUBLE) / 1000 AS monthly_revenue,
       CAST(sign(rs) * ((2 * abs(rs) + rc) // nullif(2 * rc, 0)) AS DOUBLE) / 1000 AS rolling_3m_avg,
       CAST(sign(ytd) * ((2 * abs(ytd) + 10) // 20) AS DOUBLE) / 100 AS ytd_revenue
FROM w
ORDER BY year_month
