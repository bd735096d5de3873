-- Per load batch over all rows, first 20 batch ids.
SELECT etl_batch_id, count(*) AS records_loaded,
       CAST(round(CAST(sum(CAST(gross_revenue * 100 AS HUGEINT)) AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       min(sale_date) AS earliest_sale, max(sale_date) AS latest_sale,
       count(CASE WHEN return_flag = 1 THEN 1 END) AS returns
FROM fact
GROUP BY etl_batch_id
ORDER BY etl_batch_id
LIMIT 20
