-- Net line revenue per store format and year: lines, total, mean and exact quartiles.
SELECT store_format, year, count(*) AS lines, CAST(sum(gross_revenue) AS DECIMAL(24, 2)) AS revenue,
       CAST(sum(rev_c) AS DOUBLE) / count(rev_c) / 100 AS mean_line,
       quantile_cont(CAST(gross_revenue AS DOUBLE), 0.25) AS lower_quartile,
       quantile_cont(CAST(gross_revenue AS DOUBLE), 0.5) AS median_line,
       quantile_cont(CAST(gross_revenue AS DOUBLE), 0.75) AS upper_quartile
FROM star WHERE return_flag = 0 GROUP BY store_format, year
