-- Span of staged sale dates and rows outside the calendar.
SELECT min(sale_date) AS earliest_sale, max(sale_date) AS latest_sale,
       count(DISTINCT sale_date) AS distinct_dates, count(*) AS total_records,
       count(*) FILTER (WHERE sale_date < DATE '2020-01-01') AS pre_range_records,
       count(*) FILTER (WHERE sale_date > DATE '2024-12-31') AS post_range_records
FROM stg_sales
