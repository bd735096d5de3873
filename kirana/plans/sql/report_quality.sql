-- The fact scorecard narrowed for the console.
, c AS (
    SELECT count(*) AS total_records,
           count(CASE WHEN gross_revenue <= 0 THEN 1 END) AS bad_revenue,
           count(CASE WHEN quantity <= 0 THEN 1 END) AS bad_quantity,
           count(CASE WHEN date_key IS NULL THEN 1 END) AS null_date_key,
           CAST(count(CASE WHEN gross_revenue > 0 AND quantity > 0 AND date_key IS NOT NULL THEN 1 END) AS HUGEINT) AS good
    FROM fact
)
SELECT total_records, bad_revenue, bad_quantity, null_date_key,
       CAST((2 * good * 10000 + total_records) // nullif(2 * total_records, 0) AS DOUBLE) / 100 AS quality_score_pct
FROM c
