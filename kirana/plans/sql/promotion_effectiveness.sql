-- Per promotion over all rows, with a basket index against the mean of all promotions' baskets.
, g AS (
    SELECT promotion_name, promotion_type, promo_discount_pct AS discount_pct,
           count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold,
           sum(rev_c) AS rev_c, count(rev_c) AS rn, sum(margin_c) AS mn, count(margin_c) AS md,
           CAST(sum(return_flag) AS HUGEINT) AS rf
    FROM star
    GROUP BY promotion_name, promotion_type, promo_discount_pct
), w AS (
    SELECT *, (CAST(rev_c AS DOUBLE) / rn) AS mean_c, avg(CAST(rev_c AS DOUBLE) / rn) OVER () AS mean_of_means FROM g
)
SELECT promotion_name, promotion_type, discount_pct, transactions, units_sold,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(rev_c) * ((2 * abs(rev_c) + 100 * rn) // nullif(200 * rn, 0)) AS DOUBLE) AS avg_basket_size,
       CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin_pct,
       CAST(sign(rf) * ((2 * abs(rf) * 10000 + transactions) // (2 * transactions)) AS DOUBLE) / 100 AS return_rate_pct,
       round(100 * mean_c / nullif(mean_of_means, 0), 1) AS basket_index
FROM w
ORDER BY rev_c DESC NULLS LAST
