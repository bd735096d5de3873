-- Row counts of the seven exported report tables.
SELECT 'dash_kpis' AS report_name, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'dash_yearly', count(DISTINCT year) FROM star WHERE return_flag = 0
UNION ALL SELECT 'dash_category', count(*) FROM (SELECT DISTINCT category FROM star)
UNION ALL SELECT 'dash_region', count(*) FROM (SELECT DISTINCT region FROM star WHERE return_flag = 0)
UNION ALL SELECT 'dash_top_stores', least(20, count(*)) FROM (
    SELECT DISTINCT store_name, store_city, store_state, store_format, region FROM star WHERE return_flag = 0)
UNION ALL SELECT 'dash_promotion', count(*) FROM (SELECT DISTINCT promotion_name, promo_discount_pct FROM star)
UNION ALL SELECT 'table_inventory', CAST(10 AS BIGINT)
