-- Net revenue by store opening-year cohort and sale year.
, g AS (
    SELECT st.opening_year, s.year, count(DISTINCT s.store_key) AS stores, count(*) AS transactions,
           sum(s.rev_c) AS rev_c
    FROM star s LEFT JOIN dim_store st ON s.store_key = st.store_key
    WHERE s.return_flag = 0
    GROUP BY st.opening_year, s.year
)
SELECT opening_year, year, stores, transactions,
       CAST(round(CAST(rev_c AS DECIMAL(38, 0)) * 0.000000001, 2) AS DOUBLE) AS revenue_crore,
       CAST(sign(rev_c) * ((2 * abs(rev_c) * 10000 + stores * 1000000000) // (2 * stores * 1000000000)) AS DOUBLE) / 10000
           AS revenue_per_store_crore
FROM g
ORDER BY opening_year NULLS LAST, year
