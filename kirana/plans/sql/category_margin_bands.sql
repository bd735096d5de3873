-- Categories coloured by their margin over all rows.
, g AS (
    SELECT category, sum(margin_c) AS mn, count(margin_c) AS md FROM star GROUP BY category
), r AS (
    SELECT category, CAST(sign(mn) * ((2 * abs(mn) + md) // nullif(2 * md, 0)) AS DOUBLE) / 100 AS avg_margin FROM g
)
SELECT category, avg_margin,
       CASE WHEN avg_margin >= 30 THEN 'green' WHEN avg_margin >= 20 THEN 'yellow' ELSE 'red' END AS band
FROM r
