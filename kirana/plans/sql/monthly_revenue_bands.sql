-- Monthly revenue coloured against the exact upper quartile and median of all months.
, mo AS (
    SELECT year_month,
           CAST(round(CAST(sum(rev_c) AS DECIMAL(38, 0)) * 0.000000001, 3) AS DOUBLE) AS revenue_crore
    FROM star WHERE return_flag = 0
    GROUP BY year_month
), q AS (
    SELECT quantile_cont(revenue_crore, 0.75) AS p75, quantile_cont(revenue_crore, 0.5) AS p50 FROM mo
)
SELECT year_month, revenue_crore,
       CASE WHEN revenue_crore >= p75 THEN 'green' WHEN revenue_crore >= p50 THEN 'yellow' ELSE 'red' END AS band
FROM mo, q
ORDER BY year_month
