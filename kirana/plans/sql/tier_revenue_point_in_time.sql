-- Net revenue per loyalty tier held at the time of each sale.
, chain AS (
    SELECT a.*, CASE WHEN a.customer_key = bk.base_key THEN NULL ELSE a.scd_start_date END AS valid_from
    FROM applied a
    JOIN (SELECT customer_id, max(customer_key) AS base_key FROM hist_base WHERE customer_id IS NOT NULL GROUP BY 1) bk
      ON a.customer_id = bk.customer_id
    WHERE a.customer_key >= bk.base_key
), k1 AS (
    SELECT loyalty_tier, customer_id FROM applied WHERE customer_key = 1
), credited AS (
    SELECT s.return_flag, CAST(s.gross_revenue * 100 AS HUGEINT) AS rev_c,
           CASE WHEN v.customer_key IS NULL THEN (SELECT loyalty_tier FROM k1) ELSE v.loyalty_tier END AS tier,
           CASE WHEN v.customer_key IS NULL THEN (SELECT customer_id FROM k1) ELSE v.customer_id END AS cid
    FROM stg_sales s
    LEFT JOIN chain v
      ON s.src_customer_id = v.customer_id
     AND ((s.sale_date IS NULL AND v.is_current = 1)
          OR (s.sale_date IS NOT NULL AND (v.valid_from IS NULL OR v.valid_from <= s.sale_date)
              AND s.sale_date < v.scd_end_date))
), g AS (
    SELECT tier AS loyalty_tier, count(*) AS transactions, count(DISTINCT cid) AS customers, sum(rev_c) AS rev_c
    FROM credited WHERE return_flag = 0 GROUP BY tier
), w AS (SELECT *, sum(rev_c) OVER () AS tot FROM g)
SELECT loyalty_tier, transactions, customers,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(rev_c) * sign(tot) * ((2 * abs(rev_c) * 10000 + abs(tot)) // nullif(2 * abs(tot), 0)) AS DOUBLE) / 100 AS share_pct
FROM w
ORDER BY rev_c DESC NULLS LAST
