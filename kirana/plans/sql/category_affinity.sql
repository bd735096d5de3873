-- Category pairs sold in the same store on the same day (direct self-join form).
, dc AS (
    SELECT store_key, full_date, category, sum(rev_c) AS rev_c
    FROM star WHERE return_flag = 0 AND category IS NOT NULL
    GROUP BY store_key, full_date, category
), p AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS co_occurrence_days,
           sum(a.rev_c + b.rev_c) AS s, count(a.rev_c + b.rev_c) AS n
    FROM dc a JOIN dc b ON a.store_key = b.store_key AND a.full_date = b.full_date AND a.category < b.category
    GROUP BY a.category, b.category
)
SELECT category_a, category_b, co_occurrence_days,
       CAST(sign(s) * ((2 * abs(s) * 100 + n * 1000000) // nullif(2 * n * 1000000, 0)) AS DOUBLE) / 100 AS avg_combined_rev_lac
FROM p
ORDER BY co_occurrence_days DESC, category_a, category_b
LIMIT 15
