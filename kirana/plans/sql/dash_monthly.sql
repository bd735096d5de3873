-- Net revenue per calendar month at three decimals.
SELECT year_month, year, month_num,
       CAST(round(CAST(sum(rev_c) AS DECIMAL(38, 0)) * 0.000000001, 3) AS DOUBLE) AS revenue_crore
FROM star WHERE return_flag = 0
GROUP BY year_month, year, month_num
ORDER BY year, month_num
