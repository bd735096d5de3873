-- The latest version of each staged sale, with trimmed text.
WITH cleaned AS (
    SELECT src_txn_id, sale_date, trim(sale_time, ' ' || chr(9) || chr(160)) AS sale_time, src_customer_id, src_product_id,
           src_store_id, trim(promotion_name, ' ' || chr(9) || chr(160)) AS promotion_name, quantity, unit_price, discount_pct,
           gross_revenue, standard_cost, gross_profit, trim(payment_method, ' ' || chr(9) || chr(160)) AS payment_method,
           trim(channel, ' ' || chr(9) || chr(160)) AS channel, return_flag, etl_load_date
    FROM stg_sales WHERE src_txn_id IS NOT NULL
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY src_txn_id ORDER BY etl_load_date DESC NULLS LAST, sale_date DESC NULLS LAST,
    sale_time DESC NULLS LAST, src_customer_id DESC NULLS LAST, src_product_id DESC NULLS LAST, src_store_id DESC NULLS LAST,
    promotion_name DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST,
    gross_revenue DESC NULLS LAST, standard_cost DESC NULLS LAST, gross_profit DESC NULLS LAST,
    payment_method DESC NULLS LAST, channel DESC NULLS LAST, return_flag DESC NULLS LAST) = 1
