"""Totals of a star at every level of time, place and product, for drilling down."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions import measures as m
from kirana.operators.loaded import LoadedStar

#: Each hierarchy's levels below 'all', from the top.
HIERARCHIES = {
    "time_level": ("year", "quarter"),
    "place_level": ("region", "state"),
    "product_level": ("category", "subcategory"),
}
DIMENSIONS = [c for levels in HIERARCHIES.values() for c in levels]
#: Rows whose customers are counted at a time.
PART_ROWS = 500_000
_COUNTED = (
    "time_level string, place_level string, product_level string, year int, quarter string, region string, state string, "
    "category string, subcategory string, transactions long, unique_customers long, revenue decimal(38,2), profit decimal(38,2)")


def sales_cube(star: LoadedStar) -> DataFrame:
    """Net transactions, distinct customers, revenue and profit at all 27 combinations of levels.

    One row for each combination and group in it.  ``time_level``, ``place_level`` and
    ``product_level`` name the lowest level that the row tells apart ('all' for none); columns below it are
    null.  A null at its own level is a group.  Transactions and money add up to the level above; customers
    need not, as one may buy in several groups.

    Sales are summed per customer and finest group first.  All groups of a customer then meet in one part, so
    customers are counted part by part at every level, and only the counts of groups are added up between parts.
    """
    sales = m.net(star.sales(store=["region", "state"], product=["category", "subcategory"], date=["year", "quarter"]))
    finest = sales.groupBy(*DIMENSIONS, "customer_key").agg(
        m.rows().alias("transactions"), F.sum("gross_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"))
    parts = -(-star.fact.count() // PART_ROWS) or 1
    part = F.pmod(F.xxhash64("customer_key"), F.lit(parts)).alias("part")
    counted = finest.select("*", part).groupBy("part").applyInArrow(_all_levels, _COUNTED)
    totals = [F.sum(c).alias(c) for c in ("transactions", "unique_customers", "revenue", "profit")]
    cube = counted.groupBy(*HIERARCHIES, *DIMENSIONS).agg(*totals)
    return cube.select(
        *HIERARCHIES, *DIMENSIONS, "transactions", "unique_customers",
        *(F.coalesce(c, F.lit(0)).cast("decimal(24,2)").alias(c) for c in ("revenue", "profit")))


def _all_levels(sales: pa.Table) -> pa.Table:
    """Totals and distinct customers of one part at each combination of levels."""
    money = pa.decimal128(38, 2)
    totals = [("transactions", "sum"), ("customer_key", "count_distinct", pc.CountOptions(mode="all")), ("revenue", "sum"), ("profit", "sum")]
    found = []
    for depths in product(range(3), repeat=len(HIERARCHIES)):
        kept = [c for depth, levels in zip(depths, HIERARCHIES.values()) for c in levels[:depth]]
        # The part is the same in all rows: it stands in for a key where no level is kept.
        groups = sales.group_by(["part", *kept], use_threads=False).aggregate(totals)
        n = groups.num_rows
        names = {h: pa.array([("all", *levels)[depth]] * n, pa.string()) for depth, (h, levels) in zip(depths, HIERARCHIES.items())}
        values = {c: groups[c] if c in kept else pa.nulls(n, sales.schema.field(c).type) for c in DIMENSIONS}
        found.append(pa.table({
            **names, **values, "transactions": groups["transactions_sum"], "unique_customers": groups["customer_key_count_distinct"],
            "revenue": groups["revenue_sum"].cast(money), "profit": groups["profit_sum"].cast(money)}))
    return pa.concat_tables(found)
