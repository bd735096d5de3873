"""Builders of the five dimensions.

Two profiles exist for customers and products:

* *snapshot* (the default load): every staged row is kept as it arrived, with
  derived columns added; a repeated id yields several rows and facts use the
  highest key carrying an id (its latest export).
* *clean* (the strict load): only active, named rows; text is trimmed of
  spaces, tabs and no-break spaces; missing tier and income get defaults.

Surrogate keys are gapless from 1 in natural-id order (nulls last), then load
date, assigned by :func:`kirana.operators.keys.assign_keys`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions import calendar as cal_fn
from kirana.functions.calendar import Calendar
from kirana.functions.text import clean
from kirana.operators.keys import assign_keys, known_rows, sort_ranges
from kirana.operators.lookup import sized_join

#: End date of an open (current) history version.
OPEN_END = dt.date(9999, 12, 31)
#: Default age reference of the snapshot customer build.
SNAPSHOT_AS_OF = dt.date(2024, 12, 31)
#: Region of a store whose state the map does not list.
DEFAULT_REGION = "East"
#: Name of the "no promotion" entry, the one inactive promotion.
NO_PROMOTION = "No Promotion"


def _d(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def age_group(age: Column) -> Column:
    """Age bands; a null age falls through to the oldest band."""
    return (
        F.when(age < 25, "18-24")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .otherwise("55+")
    )


def price_band(mrp: Column) -> Column:
    """List-price bands in rupees; a null price falls through to Luxury."""
    return (
        F.when(mrp < 500, "Budget")
        .when(mrp < 5000, "Mid-Range")
        .when(mrp < 25000, "Premium")
        .otherwise("Luxury")
    )


def margin_pct(mrp: Column, cost: Column) -> Column:
    """100 x (mrp - cost) / mrp at 2 dp as DECIMAL(6,2); null for a zero or null price."""
    raw = F.try_divide((mrp - cost) * F.lit(100).cast("decimal(3,0)"), mrp)
    return F.when(mrp != 0, F.round(raw, 2)).try_cast("decimal(6,2)")


# ---- date --------------------------------------------------------------------

def dim_date(spark: SparkSession, cal: Calendar = Calendar()) -> DataFrame:
    """One row per calendar day, both ends included, 21 attributes each."""
    days = spark.range(0, cal.days).select(
        F.date_add(_d(cal.start), F.col("id").cast("int")).alias("d")
    )
    attrs = cal_fn.attributes(F.col("d"), cal)
    return days.select(*[c.alias(name) for name, c in attrs.items()])


# ---- customer ---------------------------------------------------------------

_CUSTOMER_ORDER = ["customer_id", "_load_date"]


def _customer_columns(age: Column, cleaned: bool) -> list[Column]:
    txt = (lambda c: clean(c)) if cleaned else (lambda c: F.col(c))
    return [
        F.col("src_customer_id").alias("customer_id"),
        txt("full_name").alias("full_name"),
        (F.upper("gender") if cleaned else F.col("gender")).alias("gender"),
        age.cast("int").alias("age"),
        age_group(age).alias("age_group"),
        txt("city").alias("city"),
        txt("state").alias("state"),
        F.col("pincode"),
        (F.coalesce("loyalty_tier", F.lit("Bronze")) if cleaned else F.col("loyalty_tier")).alias(
            "loyalty_tier"
        ),
        (
            F.coalesce("annual_income_bracket", F.lit("Unknown"))
            if cleaned
            else F.col("annual_income_bracket")
        ).alias("income_bracket"),
        F.year("registration_date").cast("int").alias("registration_year"),
        F.col("is_active"),
        F.col("registration_date").alias("scd_start_date"),
        _d(OPEN_END).alias("scd_end_date"),
        F.lit(1).alias("is_current"),
        F.col("etl_load_date").alias("_load_date"),
    ]


def _keyed(df: DataFrame, order: list[str], key: str, source: DataFrame) -> DataFrame:
    """Number rows by natural id and load date; remaining ties are broken on
    every output column so the numbering never depends on how input is split.
    ``source`` is the staging scan the rows come from (it sizes the sort)."""
    tie_break = [c for c in df.columns if c not in order and not c.startswith("_")]
    out = assign_keys(df, [*order, *tie_break], key, partitions=sort_ranges(source))
    result = out.drop(*[c for c in out.columns if c.startswith("_")])
    result.row_count = known_rows(out)
    return result


def dim_customer_snapshot(
    customers: DataFrame, as_of: dt.date = SNAPSHOT_AS_OF
) -> DataFrame:
    """Default customer dimension: every staged row, uncleaned, one open version each.

    Age is whole days from birth to ``as_of`` divided by 365, rounded down.
    """
    return _keyed(customer_rows(customers, as_of), _CUSTOMER_ORDER, "customer_key", customers)


def customer_rows(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """The rows of :func:`dim_customer_snapshot` before they get keys, with ``_load_date``."""
    age = F.floor(F.datediff(_d(as_of), F.col("dob")) / 365)
    return customers.select(*_customer_columns(age, cleaned=False))


def dim_customer_clean(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Cleaned customer dimension of the strict load.

    Keeps active rows with a name and an id (repeated ids keep every row).
    Age counts calendar-year boundaries from birth to ``as_of``.
    """
    kept = customers.where(
        (F.col("is_active") == 1)
        & F.col("full_name").isNotNull()
        & F.col("src_customer_id").isNotNull()
    )
    age = F.year(_d(as_of)) - F.year("dob")
    rows = kept.select(*_customer_columns(age, cleaned=True))
    return _keyed(rows, _CUSTOMER_ORDER, "customer_key", customers)


# ---- product ----------------------------------------------------------------

def _product_columns(cleaned: bool) -> list[Column]:
    txt = (lambda c: clean(c)) if cleaned else (lambda c: F.col(c))
    return [
        F.col("src_product_id").alias("product_id"),
        txt("product_name").alias("product_name"),
        txt("category").alias("category"),
        txt("subcategory").alias("subcategory"),
        txt("brand").alias("brand"),
        F.col("mrp"),
        F.col("standard_cost"),
        margin_pct(F.col("mrp"), F.col("standard_cost")).alias("standard_margin_pct"),
        price_band(F.col("mrp")).alias("price_band"),
        F.col("is_perishable"),
        F.col("is_active"),
        F.year("launch_date").cast("int").alias("launch_year"),
        F.col("etl_load_date").alias("_load_date"),
    ]


def dim_product_snapshot(products: DataFrame) -> DataFrame:
    """Default product dimension: every staged row with margin, price band and launch year."""
    return _keyed(products.select(*_product_columns(False)), ["product_id", "_load_date"], "product_key", products)


def dim_product_clean(products: DataFrame) -> DataFrame:
    """Cleaned product dimension: active, named rows with trimmed text (a null id is kept)."""
    kept = products.where((F.col("is_active") == 1) & F.col("product_name").isNotNull())
    return _keyed(kept.select(*_product_columns(True)), ["product_id", "_load_date"], "product_key", products)


# ---- store ------------------------------------------------------------------

def dim_store(stores: DataFrame, region_map: DataFrame, default_region: str = DEFAULT_REGION) -> DataFrame:
    """Every staged store with its sales region; manager and load date are dropped.

    The region is that of the exactly equal state in ``region_map``; a state the
    map lacks, or a null state, gets ``default_region``.
    """
    regions = region_map.select(F.col("state").alias("_map_state"), F.col("region").alias("_map_region"))
    joined = sized_join(stores, regions, "state", "_map_state", "left")
    rows = joined.select(
        F.col("src_store_id").alias("store_id"),
        "store_name",
        "store_format",
        "city",
        "state",
        "store_tier",
        F.when(F.col("_map_state").isNull(), F.lit(default_region))
        .otherwise(F.col("_map_region"))
        .alias("region"),
        "area_sqft",
        F.year("opening_date").cast("int").alias("opening_year"),
        "staff_count",
        "monthly_rent_lakh",
        "has_parking",
        "is_active",
        F.col("etl_load_date").alias("_load_date"),
    )
    return _keyed(rows, ["store_id", "_load_date"], "store_key", stores)


# ---- promotion --------------------------------------------------------------

def dim_promotion(promotions: DataFrame) -> DataFrame:
    """One row per distinct promotion name, attributes from its lowest-seq listing.

    Keys follow each name's lowest seq.  The input is a short reference list,
    and the numbering window runs over one row per distinct name.
    """
    first = promotions.groupBy("promotion_name").agg(
        F.min("seq").alias("_first_seq"),
        F.min_by(
            F.struct("promotion_type", "discount_pct", "channel"), F.col("seq")
        ).alias("_first"),
    )
    order = Window.orderBy(F.col("_first_seq").asc_nulls_last(), F.col("promotion_name"))
    return first.select(
        F.row_number().over(order).cast("long").alias("promotion_key"),
        "promotion_name",
        F.col("_first.promotion_type").alias("promotion_type"),
        F.col("_first.discount_pct").alias("discount_pct"),
        F.when(F.col("promotion_name") == NO_PROMOTION, 0).otherwise(1).alias("is_active_promo"),
        F.col("_first.channel").alias("channel"),
    )
