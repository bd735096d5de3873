"""Declared schemas of the staging inputs and the warehouse tables.

Ids and keys are BIGINT, money is DECIMAL(p,2), flags are INT 0/1, dates are
DATE and the sale time is ``HH:mm:ss`` text.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_SIMPLE: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DATE": DateType(),
}


def _type(name: str) -> DataType:
    dec = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", name)
    if dec:
        return DecimalType(int(dec.group(1)), int(dec.group(2)))
    return _SIMPLE[name]


def _columns(spec: str) -> StructType:
    """StructType from ``"name TYPE, name TYPE, ..."`` using the types above.

    Built without a Spark session so the schemas can be imported anywhere.
    """
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = item.split()
        fields.append(StructField(name, _type(type_name), True))
    return StructType(fields)


STG_SALES = _columns(
    "src_txn_id BIGINT, sale_date DATE, sale_time STRING, src_customer_id BIGINT, "
    "src_product_id BIGINT, src_store_id BIGINT, promotion_name STRING, quantity INT, "
    "unit_price DECIMAL(12,2), discount_pct DECIMAL(5,2), gross_revenue DECIMAL(14,2), "
    "standard_cost DECIMAL(14,2), gross_profit DECIMAL(14,2), payment_method STRING, "
    "channel STRING, return_flag INT, etl_load_date DATE"
)

STG_CUSTOMERS = _columns(
    "src_customer_id BIGINT, full_name STRING, email STRING, phone STRING, dob DATE, "
    "gender STRING, city STRING, state STRING, pincode INT, registration_date DATE, "
    "loyalty_tier STRING, annual_income_bracket STRING, is_active INT, etl_load_date DATE"
)

STG_PRODUCTS = _columns(
    "src_product_id BIGINT, product_name STRING, category STRING, subcategory STRING, "
    "brand STRING, mrp DECIMAL(12,2), standard_cost DECIMAL(12,2), weight_kg DECIMAL(6,2), "
    "is_perishable INT, reorder_level INT, supplier_code STRING, launch_date DATE, "
    "is_active INT, etl_load_date DATE"
)

STG_STORES = _columns(
    "src_store_id BIGINT, store_name STRING, store_format STRING, city STRING, state STRING, "
    "store_tier STRING, area_sqft INT, opening_date DATE, manager_name STRING, "
    "staff_count INT, monthly_rent_lakh DECIMAL(8,2), has_parking INT, is_active INT, "
    "etl_load_date DATE"
)

PROMOTIONS = _columns(
    "seq INT, promotion_name STRING, promotion_type STRING, discount_pct DECIMAL(5,2), "
    "channel STRING"
)

REGION_MAP = _columns("state STRING, region STRING")

CUSTOMER_CHANGES = _columns(
    "customer_id BIGINT, effective_date DATE, seq BIGINT, loyalty_tier STRING"
)

STAGING = {
    "stg_sales": STG_SALES,
    "stg_customers": STG_CUSTOMERS,
    "stg_products": STG_PRODUCTS,
    "stg_stores": STG_STORES,
    "promotions": PROMOTIONS,
    "region_map": REGION_MAP,
    "customer_changes": CUSTOMER_CHANGES,
}

DIM_DATE = _columns(
    "date_key INT, full_date DATE, day_of_week STRING, day_of_week_num INT, "
    "day_of_month INT, day_of_year INT, week_of_year INT, month_num INT, month_name STRING, "
    "month_short STRING, quarter STRING, quarter_num INT, year INT, year_month STRING, "
    "is_weekend INT, is_month_start INT, is_month_end INT, fiscal_year INT, "
    "fiscal_quarter STRING, season STRING, is_festival_month INT"
)

DIM_CUSTOMER = _columns(
    "customer_key BIGINT, customer_id BIGINT, full_name STRING, gender STRING, age INT, "
    "age_group STRING, city STRING, state STRING, pincode INT, loyalty_tier STRING, "
    "income_bracket STRING, registration_year INT, is_active INT, scd_start_date DATE, "
    "scd_end_date DATE, is_current INT"
)

DIM_PRODUCT = _columns(
    "product_key BIGINT, product_id BIGINT, product_name STRING, category STRING, "
    "subcategory STRING, brand STRING, mrp DECIMAL(12,2), standard_cost DECIMAL(12,2), "
    "standard_margin_pct DECIMAL(6,2), price_band STRING, is_perishable INT, is_active INT, "
    "launch_year INT"
)

DIM_STORE = _columns(
    "store_key BIGINT, store_id BIGINT, store_name STRING, store_format STRING, city STRING, "
    "state STRING, store_tier STRING, region STRING, area_sqft INT, opening_year INT, "
    "staff_count INT, monthly_rent_lakh DECIMAL(8,2), has_parking INT, is_active INT"
)

DIM_PROMOTION = _columns(
    "promotion_key BIGINT, promotion_name STRING, promotion_type STRING, "
    "discount_pct DECIMAL(5,2), is_active_promo INT, channel STRING"
)

FACT_SALES = _columns(
    "sales_key BIGINT, date_key INT, customer_key BIGINT, product_key BIGINT, "
    "store_key BIGINT, promotion_key BIGINT, sale_date DATE, sale_time STRING, "
    "payment_method STRING, channel STRING, quantity INT, unit_price DECIMAL(12,2), "
    "discount_pct DECIMAL(5,2), gross_revenue DECIMAL(14,2), standard_cost DECIMAL(14,2), "
    "gross_profit DECIMAL(14,2), profit_margin_pct DECIMAL(6,2), return_flag INT, "
    "etl_batch_id STRING, etl_load_date DATE"
)

ETL_AUDIT_LOG = _columns(
    "log_id BIGINT, batch_id STRING, table_name STRING, run_date DATE, "
    "records_extracted BIGINT, records_loaded BIGINT, records_rejected BIGINT, "
    "status STRING, error_message STRING, duration_seconds INT"
)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
