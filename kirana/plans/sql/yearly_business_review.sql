-- Per year: totals of the daily view, the best day, and the top category and region by the views' rounded revenue.
, daily AS (
    SELECT full_date, year, count(*) AS transactions, sum(quantity) AS units_sold, sum(gross_revenue) AS revenue,
           sum(gross_profit) AS profit, sum(return_flag) AS returns
    FROM star GROUP BY full_date, year
), yearly AS (
    SELECT year, CAST(sum(transactions) AS BIGINT) AS transactions, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units_sold,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(24, 2)) AS gross_revenue, CAST(coalesce(sum(profit), 0) AS DECIMAL(24, 2)) AS gross_profit,
           CAST(coalesce(sum(returns), 0) AS BIGINT) AS returns
    FROM daily GROUP BY year
), best AS (
    SELECT year, full_date AS best_day FROM daily
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST, full_date) = 1
), category_parts AS (
    SELECT year, category AS name, round(CAST(sum(rev_c) AS DECIMAL(38, 0)) * 0.000000001, 2) AS crore
    FROM star GROUP BY year, quarter, category, subcategory
), region_parts AS (
    SELECT year, region AS name, round(CAST(sum(rev_c) AS DECIMAL(38, 0)) * 0.000000001, 2) AS crore
    FROM star GROUP BY year, store_name, store_city, store_state, region, store_format, store_tier
), top_categories AS (
    SELECT year, name FROM category_parts GROUP BY year, name
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY coalesce(sum(crore), 0) DESC, name NULLS LAST) = 1
), top_regions AS (
    SELECT year, name FROM region_parts GROUP BY year, name
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY coalesce(sum(crore), 0) DESC, name NULLS LAST) = 1
)
SELECT yearly.*, best_day, c.name AS top_category, r.name AS top_region
FROM yearly JOIN best USING (year) JOIN top_categories c USING (year) JOIN top_regions r USING (year)
