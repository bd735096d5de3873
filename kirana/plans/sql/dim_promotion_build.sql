-- One row per promotion name, attributes from its first listing.
WITH f AS (
    SELECT promotion_name, min(seq) AS first_seq,
           arg_min(promotion_type, seq) AS promotion_type, arg_min(discount_pct, seq) AS discount_pct,
           arg_min(channel, seq) AS channel
    FROM promotions GROUP BY promotion_name
)
SELECT row_number() OVER (ORDER BY first_seq) AS promotion_key, promotion_name, promotion_type, discount_pct,
       CASE WHEN promotion_name = 'No Promotion' THEN 0 ELSE 1 END AS is_active_promo, channel
FROM f
