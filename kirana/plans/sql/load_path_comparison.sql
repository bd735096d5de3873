-- Net lines and revenue per year and category in the default and the strict star.
, both_loads AS (
    SELECT year, trim(category, ' ' || chr(9) || chr(160)) AS category, gross_revenue AS a, NULL AS b, 1 AS la, 0 AS lb
    FROM star WHERE return_flag = 0
    UNION ALL SELECT year, category, NULL, gross_revenue, 0, 1 FROM strict_sales
)
SELECT year, category, CAST(sum(la) AS BIGINT) AS default_lines, CAST(sum(lb) AS BIGINT) AS strict_lines,
       coalesce(sum(a), 0) AS default_revenue, coalesce(sum(b), 0) AS strict_revenue,
       coalesce(sum(a), 0) - coalesce(sum(b), 0) AS revenue_gap
FROM both_loads GROUP BY year, category
