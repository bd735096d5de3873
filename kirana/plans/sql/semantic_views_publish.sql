-- Row counts of the three published views.
SELECT 'v_daily_sales' AS view_name, count(DISTINCT full_date) AS row_count FROM star
UNION ALL
SELECT 'v_category_performance', count(*) FROM (SELECT DISTINCT category, subcategory, year, quarter FROM star)
UNION ALL
SELECT 'v_store_performance', count(*) FROM (
    SELECT DISTINCT store_name, store_city, store_state, region, store_format, store_tier, year FROM star)
