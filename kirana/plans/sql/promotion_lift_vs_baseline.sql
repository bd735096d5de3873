-- Each promotion's mean basket against the 'No Promotion' baseline, all rows.
, g AS (
    SELECT promotion_name, sum(rev_c) AS s, count(rev_c) AS n
    FROM star GROUP BY promotion_name
), w AS (
    SELECT *, max(CASE WHEN promotion_name = 'No Promotion' THEN s END) OVER () AS bs,
              max(CASE WHEN promotion_name = 'No Promotion' THEN n END) OVER () AS bn
    FROM g
)
SELECT promotion_name,
       CAST(sign(s) * ((2 * abs(s) + 100 * n) // nullif(200 * n, 0)) AS DOUBLE) AS avg_basket_size,
       CASE WHEN promotion_name = 'No Promotion' THEN 100.0
            ELSE CAST(sign(s * bn) * sign(n * bs)
                      * ((2 * abs(s * bn) * 1000 + abs(n * bs)) // nullif(2 * abs(n * bs), 0)) AS DOUBLE) / 10
       END AS lift_index
FROM w
ORDER BY lift_index DESC NULLS LAST, promotion_name
