-- Promotions coloured by their listed discount.
, g AS (SELECT DISTINCT promotion_name, promo_discount_pct AS discount_pct FROM star)
SELECT promotion_name, discount_pct,
       CASE WHEN discount_pct >= 40 THEN 'red' WHEN discount_pct >= 20 THEN 'yellow' ELSE 'green' END AS band
FROM g
