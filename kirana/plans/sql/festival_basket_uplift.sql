-- Festival-month basket over regular-month basket, net.
, g AS (
    SELECT sum(CASE WHEN is_festival_month = 1 THEN rev_c END) AS fs,
           count(CASE WHEN is_festival_month = 1 THEN rev_c END) AS fn,
           sum(CASE WHEN is_festival_month <> 1 THEN rev_c END) AS rs,
           count(CASE WHEN is_festival_month <> 1 THEN rev_c END) AS rn
    FROM star WHERE return_flag = 0
)
SELECT CAST(fs AS DOUBLE) / 100 / nullif(fn, 0) AS festival_basket,
       CAST(rs AS DOUBLE) / 100 / nullif(rn, 0) AS regular_basket,
       CAST(sign(fs * rn - rs * fn) * sign(rs * fn)
            * ((2 * abs(fs * rn - rs * fn) * 10000 + abs(rs * fn)) // nullif(2 * abs(rs * fn), 0)) AS DOUBLE) / 100 AS uplift_pct
FROM g
