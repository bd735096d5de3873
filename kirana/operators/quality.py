"""Data-quality checks on staging and on the built star.

Staging checks (nulls, repeated ids, negative revenue, orphans, date span)
feed a gate that stops the strict load; star checks count violations of the
declared keys and not-null columns, which Parquet tables cannot enforce.
Each check is one aggregate pass (counts of conditions), never a collect of
rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions import measures as m
from kirana.operators.lookup import sized_join
from kirana.sources.staging import Staging

CALENDAR_LO = dt.date(2020, 1, 1)
CALENDAR_HI = dt.date(2024, 12, 31)
#: Default gate limit: this share of the staged sales rows, per check.
GATE_SHARE = 0.02


def _d(value: dt.date) -> F.Column:
    return F.lit(str(value)).cast("date")


def dq_null_counts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Nulls in the sales id, revenue and date and in the customer id (four rows)."""
    s = sales.agg(
        m.count_where(F.col("src_txn_id").isNull()).alias("src_txn_id"),
        m.count_where(F.col("gross_revenue").isNull()).alias("gross_revenue"),
        m.count_where(F.col("sale_date").isNull()).alias("sale_date"),
    )
    c = customers.agg(m.count_where(F.col("src_customer_id").isNull()).alias("src_customer_id"))
    rows = s.select(
        F.inline(F.array(
            F.struct(F.lit("stg_sales").alias("table_name"), F.lit("src_txn_id").alias("column_name"),
                     F.col("src_txn_id").alias("null_count")),
            F.struct(F.lit("stg_sales").alias("table_name"), F.lit("gross_revenue").alias("column_name"),
                     F.col("gross_revenue").alias("null_count")),
            F.struct(F.lit("stg_sales").alias("table_name"), F.lit("sale_date").alias("column_name"),
                     F.col("sale_date").alias("null_count")),
        ))
    )
    cust = c.select(
        F.lit("stg_customers").alias("table_name"), F.lit("src_customer_id").alias("column_name"),
        F.col("src_customer_id").alias("null_count"),
    )
    return rows.unionByName(cust)


def dq_duplicates(sales: DataFrame) -> DataFrame:
    """Sales ids on more than one row, with their row count, most frequent first.
    All null ids form one group."""
    return (
        sales.groupBy("src_txn_id")
        .agg(m.rows().alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc(), F.col("src_txn_id").asc_nulls_last())
    )


def dq_negative_revenue(sales: DataFrame) -> DataFrame:
    """Rows whose revenue is strictly below zero."""
    return sales.agg(m.count_where(F.col("gross_revenue") < 0).alias("negative_revenue_count"))


def dq_orphans(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales whose customer id matches no staged customer; a null id is an orphan."""
    known = customers.where(F.col("src_customer_id").isNotNull()).select(
        F.col("src_customer_id").alias("_known_id")
    ).distinct()
    orphans = sized_join(sales.select("src_customer_id"), known, "src_customer_id", "_known_id", "left_anti")
    return orphans.agg(m.rows().alias("orphan_sales"))


def dq_date_range(sales: DataFrame, lo: dt.date = CALENDAR_LO, hi: dt.date = CALENDAR_HI) -> DataFrame:
    """Span of sale dates and rows strictly outside ``lo`` .. ``hi``."""
    d = F.col("sale_date")
    return sales.agg(
        F.min(d).alias("earliest_sale"),
        F.max(d).alias("latest_sale"),
        F.count_distinct(d).alias("distinct_dates"),
        m.rows().alias("total_records"),
        m.count_where(d < _d(lo)).alias("pre_range_records"),
        m.count_where(d > _d(hi)).alias("post_range_records"),
    )


GATE_CHECKS = (
    "null_txn_id", "null_revenue", "null_sale_date", "null_customer_id", "duplicate_rows",
    "negative_revenue", "orphan_sales", "pre_range_records", "post_range_records",
)


def staging_checks(staging: Staging, lo: dt.date = CALENDAR_LO, hi: dt.date = CALENDAR_HI) -> DataFrame:
    """All staging checks as ``check_name, violations`` rows, plus a ``_rows`` row.

    Both tables are scanned once.  A sale counts under its own id and under its customer's,
    so one grouping finds repeated sales ids and customers that aren't staged.  Counts that need no
    grouping travel with the sale's id.
    """
    d, one = F.col("sale_date"), F.lit(1).cast("long")
    checks = {
        "null_txn_id": F.col("src_txn_id").isNull(),
        "null_revenue": F.col("gross_revenue").isNull(),
        "null_sale_date": d.isNull(),
        "negative_revenue": F.col("gross_revenue") < 0,
        "pre_range_records": d < _d(lo),
        "post_range_records": d > _d(hi),
    }

    def key(kind: str, column: str, sales: F.Column, customers: F.Column, counted: bool) -> F.Column:
        counts = [(F.when(c, one).otherwise(0) if counted else 0 * one).alias(n) for n, c in checks.items()]
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"), sales.alias("sales"), customers.alias("customers"), *counts)

    sold = staging.sales.select(F.inline(F.array(
        key("sale", "src_txn_id", one, 0 * one, True), key("customer", "src_customer_id", one, 0 * one, False))))
    known = staging.customers.select(
        F.lit("customer").alias("kind"), F.col("src_customer_id").alias("id"), (0 * one).alias("sales"), one.alias("customers"),
        *((0 * one).alias(n) for n in checks))
    grouped = sold.unionByName(known).groupBy("kind", "id").agg(*(F.sum(c).alias(c) for c in ("sales", "customers", *checks)))
    sale, missing = F.col("kind") == "sale", F.col("id").isNull()

    def total(rows: F.Column, value: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0))

    found = {
        "_rows": total(sale, F.col("sales")),
        **{n: total(sale, F.col(n)) for n in checks},
        "null_customer_id": total(~sale & missing, F.col("customers")),
        "duplicate_rows": total(sale, F.col("sales") - 1),
        "orphan_sales": total(~sale & (missing | (F.col("customers") == 0)), F.col("sales")),
    }
    return _long(grouped.agg(*(c.alias(n) for n, c in found.items())), list(found))


def _long(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Spread a one-row aggregate into ``check_name, violations`` rows."""
    return one_row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names
    ])))


def dq_gate(staging: Staging, limit: float | None = None) -> DataFrame:
    """Compare each staging check with its limit (default 2% of the staged sales rows).

    Returns ``check_name, violations, limit, passed``; the strict load proceeds
    only when every row passes.
    """
    checks = staging_checks(staging)
    if limit is None:
        # A window over the ten check rows carries the row count to each of them.
        rows = F.max(F.when(F.col("check_name") == "_rows", F.col("violations"))).over(Window.partitionBy())
        lim = rows * F.lit(GATE_SHARE)
    else:
        lim = F.lit(float(limit))
    out = checks.select("check_name", "violations", lim.cast("double").alias("limit"))
    order = F.array_position(F.array(*[F.lit(n) for n in GATE_CHECKS]), F.col("check_name"))
    return (
        out.where(F.col("check_name") != "_rows")
        .select("check_name", "violations", "limit", (F.col("violations") <= F.col("limit")).alias("passed"))
        .orderBy(order)
    )


class GateFailed(RuntimeError):
    """The staging checks exceeded their limits; nothing was written."""


def enforce_gate(gate: DataFrame) -> list:
    """Raise :class:`GateFailed` if any check failed; return the (few) gate rows."""
    rows = gate.collect()  # one row per check: a fixed, small set
    failed = [r.check_name for r in rows if not r.passed]
    if failed:
        raise GateFailed("staging checks failed: " + ", ".join(failed))
    return rows


def _pk_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows with a null key plus rows beyond the first for each key value."""
    per_key = df.groupBy(key).agg(m.rows().alias("_n"))
    return per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)), F.lit(0)
        ).cast("bigint").alias("violations")
    )


def _fk_violations(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose non-null key has no dimension row (null is legal)."""
    keys = dim.select(F.col(key).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    missing = sized_join(
        fact.select(key).where(F.col(key).isNotNull()), keys, key, "_dim_key", "left_anti"
    )
    return missing.agg(m.rows().alias("violations"))


def _nn_violations(df: DataFrame, col: str) -> DataFrame:
    return df.agg(m.count_where(F.col(col).isNull()).alias("violations"))


def dq_constraints(dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Primary keys, foreign keys and not-null columns of a built star (15 rows)."""
    pk = [
        ("dim_date", "date_key"), ("dim_customer", "customer_key"), ("dim_product", "product_key"),
        ("dim_store", "store_key"), ("dim_promotion", "promotion_key"),
    ]
    parts = []
    for table, key in pk:
        parts.append(_pk_violations(dims[table], key).select(
            F.lit(table).alias("table_name"), F.lit(f"pk_{key}").alias("constraint_name"), "violations"))
    parts.append(_pk_violations(fact, "sales_key").select(
        F.lit("fact_sales").alias("table_name"), F.lit("pk_sales_key").alias("constraint_name"), "violations"))
    for table, key in pk:
        parts.append(_fk_violations(fact, dims[table], key).select(
            F.lit("fact_sales").alias("table_name"), F.lit(f"fk_{key}").alias("constraint_name"), "violations"))
    for table, col in [("dim_date", "full_date"), ("dim_customer", "customer_id"),
                       ("dim_product", "product_id"), ("dim_store", "store_id")]:
        parts.append(_nn_violations(dims[table], col).select(
            F.lit(table).alias("table_name"), F.lit(f"nn_{col}").alias("constraint_name"), "violations"))
    return reduce(DataFrame.unionByName, parts)


def table_inventory(staging: Staging, dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Row counts of every staging, dimension and fact table, always counted."""
    tables = [
        ("stg_sales", "Staging", staging.sales), ("stg_customers", "Staging", staging.customers),
        ("stg_products", "Staging", staging.products), ("stg_stores", "Staging", staging.stores),
        *[(name, "Dimension", dims[name]) for name in
          ("dim_date", "dim_customer", "dim_product", "dim_store", "dim_promotion")],
        ("fact_sales", "Facts", fact),
    ]
    parts = [
        df.agg(m.rows().alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count")
        for name, layer, df in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def load_totals(fact: DataFrame) -> DataFrame:
    """Control totals over every fact row: revenue and profit in crore, mean margin (1 dp)."""
    return fact.agg(
        m.revenue_crore("gross_revenue", 1).alias("gmv_crore"),
        m.revenue_crore("gross_profit", 1).alias("profit_crore"),
        m.margin(digits=1).alias("avg_margin"),
    )


def staging_column_profile(staging: Staging) -> DataFrame:
    """Rows, nulls and distinct non-null values of every staging column.

    Each column is counted from a scan of its own that reads nothing else.  Equal values are
    added up before they are shuffled, so a frequent one costs no more than a rare one.
    Distinct counts are exact and compare text exactly (case and padding matter).
    """
    parts = []
    for name in ("stg_sales", "stg_customers", "stg_products", "stg_stores"):
        df = staging.table(name)
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("value")).agg(m.rows().alias("n"))
            parts.append(values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
                F.count("value").alias("distinct_count"),
            ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "row_count", "null_count", "distinct_count"))
    return reduce(DataFrame.unionByName, parts)
