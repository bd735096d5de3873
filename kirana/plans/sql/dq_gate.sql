-- Each staging check against 2% of the staged sales rows.
WITH lim AS (SELECT count(*) * 0.02 AS lim FROM stg_sales),
checks AS (
    SELECT 1 AS ord, 'null_txn_id' AS check_name, count(*) FILTER (WHERE src_txn_id IS NULL) AS violations FROM stg_sales
    UNION ALL SELECT 2, 'null_revenue', count(*) FILTER (WHERE gross_revenue IS NULL) FROM stg_sales
    UNION ALL SELECT 3, 'null_sale_date', count(*) FILTER (WHERE sale_date IS NULL) FROM stg_sales
    UNION ALL SELECT 4, 'null_customer_id', count(*) FILTER (WHERE src_customer_id IS NULL) FROM stg_customers
    UNION ALL SELECT 5, 'duplicate_rows', coalesce(sum(n - 1), 0)
              FROM (SELECT count(*) AS n FROM stg_sales GROUP BY src_txn_id HAVING count(*) > 1)
    UNION ALL SELECT 6, 'negative_revenue', count(*) FILTER (WHERE gross_revenue < 0) FROM stg_sales
    UNION ALL SELECT 7, 'orphan_sales', count(*) FROM stg_sales s
              WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.src_customer_id = s.src_customer_id)
    UNION ALL SELECT 8, 'pre_range_records', count(*) FILTER (WHERE sale_date < DATE '2020-01-01') FROM stg_sales
    UNION ALL SELECT 9, 'post_range_records', count(*) FILTER (WHERE sale_date > DATE '2024-12-31') FROM stg_sales
)
SELECT check_name, CAST(violations AS BIGINT) AS violations, CAST(lim AS DOUBLE) AS "limit",
       violations <= lim AS passed
FROM checks, lim
ORDER BY ord
