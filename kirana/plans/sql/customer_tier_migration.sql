-- Loyalty-tier moves per year: every accepted change that brought another tier.
SELECT CAST(year(effective_date) AS INTEGER) AS year, prev_tier AS from_tier, new_tier AS to_tier,
       count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM hist_kept
GROUP BY year(effective_date), prev_tier, new_tier
ORDER BY year, from_tier NULLS LAST, to_tier NULLS LAST
