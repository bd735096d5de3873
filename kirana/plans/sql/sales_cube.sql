-- Net totals of the strict star at all levels of time, place and product.
, time_levels AS (SELECT * FROM (VALUES ('all'), ('year'), ('quarter')) AS t(time_level)),
place_levels AS (SELECT * FROM (VALUES ('all'), ('region'), ('state')) AS t(place_level)),
product_levels AS (SELECT * FROM (VALUES ('all'), ('category'), ('subcategory')) AS t(product_level))
SELECT time_level, place_level, product_level,
       CASE WHEN time_level <> 'all' THEN year END AS year, CASE WHEN time_level = 'quarter' THEN quarter END AS quarter,
       CASE WHEN place_level <> 'all' THEN region END AS region, CASE WHEN place_level = 'state' THEN state END AS state,
       CASE WHEN product_level <> 'all' THEN category END AS category,
       CASE WHEN product_level = 'subcategory' THEN subcategory END AS subcategory,
       count(*) AS transactions, count(DISTINCT customer_key) AS unique_customers,
       coalesce(sum(gross_revenue), 0) AS revenue, coalesce(sum(gross_profit), 0) AS profit
FROM strict_sales, time_levels, place_levels, product_levels GROUP BY ALL
