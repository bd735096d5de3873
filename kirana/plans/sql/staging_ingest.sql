-- The written sales staging table: every staged row unchanged.
SELECT src_txn_id, sale_date, sale_time, src_customer_id, src_product_id, src_store_id, promotion_name, quantity,
       unit_price, discount_pct, gross_revenue, standard_cost, gross_profit, payment_method, channel,
       return_flag, etl_load_date
FROM stg_sales
