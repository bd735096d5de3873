"""The strict fact load, its reject analysis, and pricing of staged sales.

The strict load keeps only sales with positive revenue and quantity that
match every dimension by natural key (the cleaned customer and product
dimensions included); an id carried by several dimension rows yields one fact
row per matching combination, as an inner join does.  The default load lives
in :mod:`kirana.operators.star`.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.calendar import Calendar
from kirana.operators import dimensions as dims
from kirana.operators.assembly import PLACE, assembled, placed
from kirana.operators.keys import assign_keys, sort_ranges
from kirana.operators.lookup import sized_join
from kirana.functions.measures import hundredths_to_pct
from kirana.operators.star import FACT_COLUMNS, batch_id, margin_hundredths
from kirana.session import reliable_checkpoint
from kirana.sources.staging import Staging

REJECT_REASONS = (
    "bad_revenue", "bad_quantity", "unknown_date", "unknown_customer", "unknown_product",
    "unknown_store", "unknown_promotion", "loaded",
)


def strict_margin(revenue: Column, profit: Column) -> Column:
    """100 x profit / revenue at 2 dp as DECIMAL(6,2) (revenue is positive here)."""
    return hundredths_to_pct(margin_hundredths(revenue, profit)).try_cast("decimal(6,2)")


def _derived(keyed: DataFrame) -> DataFrame:
    """The whole fact from the columns that joins and sorts carry."""
    return keyed.select(
        "*", strict_margin(F.col("gross_revenue"), F.col("gross_profit")).alias("profit_margin_pct"),
        batch_id(F.col("sale_date")).alias("etl_batch_id")).select(*FACT_COLUMNS)


#: What a sale needs to be loaded, besides its members.
_SOLD = "gross_revenue > 0 and quantity > 0"


@dataclass
class StrictStar:
    """The strict star over one set of staging tables for one run date."""

    staging: Staging
    run_date: dt.date
    calendar: Calendar = field(default_factory=Calendar)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.staging.spark, self.calendar)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer_clean(self.staging.customers, self.run_date)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product_clean(self.staging.products)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dims.dim_store(self.staging.stores, self.staging.region_map)

    @cached_property
    def dim_promotion(self) -> DataFrame:
        return reliable_checkpoint(dims.dim_promotion(self.staging.promotions))

    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_store": self.dim_store,
            "dim_promotion": self.dim_promotion,
        }

    def _matches(self) -> list[tuple[str, DataFrame, str, str]]:
        """(reason, natural-key lookup, sales column, key column) in check order."""
        return [
            ("unknown_date", self.dim_date.select(F.col("full_date").alias("_m_id"), F.col("date_key").alias("_m_key")),
             "sale_date", "date_key"),
            ("unknown_customer", self.dim_customer.select(F.col("customer_id").alias("_m_id"),
                                                          F.col("customer_key").alias("_m_key")),
             "src_customer_id", "customer_key"),
            ("unknown_product", self.dim_product.select(F.col("product_id").alias("_m_id"),
                                                        F.col("product_key").alias("_m_key")),
             "src_product_id", "product_key"),
            ("unknown_store", self.dim_store.select(F.col("store_id").alias("_m_id"),
                                                    F.col("store_key").alias("_m_key")),
             "src_store_id", "store_key"),
            ("unknown_promotion", self.dim_promotion.select(F.col("promotion_name").alias("_m_id"),
                                                            F.col("promotion_key").alias("_m_key")),
             "promotion_name", "promotion_key"),
        ]

    def prepare(self, names=("customer", "product", "store", "promotion")) -> "StrictStar":
        """Build the named dimensions concurrently, by default all that the strict load needs."""
        todo = [f"dim_{n}" for n in names if f"dim_{n}" not in self.__dict__]
        if todo:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                built = dict(zip(todo, pool.map(lambda n: getattr(type(self), n).func(self), todo)))
            for name, df in built.items():
                self.__dict__.setdefault(name, df)
        return self

    def _matched(self, df: DataFrame) -> DataFrame:
        """Every combination of a sale with members that carry its ids."""
        self.prepare()
        for _, lookup, col, key in self._matches():
            joined = sized_join(df, lookup, col, "_m_id", "inner")
            df = joined.drop("_m_id").withColumnRenamed("_m_key", key)
        return df

    def fact_rows(self) -> DataFrame:
        """Strict fact rows before sales keys are assigned."""
        df = self._matched(self.staging.sales.where(_SOLD))
        return df.select(
            *[F.col(c) for c in ("date_key", "customer_key", "product_key", "store_key", "promotion_key")],
            "sale_date", "sale_time", "payment_method", "channel", "quantity", "unit_price", "discount_pct",
            "gross_revenue", "standard_cost", "gross_profit",
            strict_margin(F.col("gross_revenue"), F.col("gross_profit")).alias("profit_margin_pct"),
            "return_flag",
            batch_id(F.col("sale_date")).alias("etl_batch_id"),
            F.lit(str(self.run_date)).cast("date").alias("etl_load_date"),
            "src_txn_id",
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The strict fact, sales_key gapless from 1 (ordered by staged id)."""
        rows = self.fact_rows().drop("profit_margin_pct", "etl_batch_id")
        return _derived(assign_keys(rows, ["src_txn_id"], "sales_key", partitions=sort_ranges(self.staging.sales)))

    def fact_by_month(self) -> DataFrame:
        """The rows of :attr:`fact`, dealt to tasks by month (see :mod:`kirana.operators.assembly`)."""
        rows, parts = placed(self.staging.sales.where(_SOLD))
        ids = ["sale_date", "src_customer_id", "src_product_id", "src_store_id", "promotion_name"]
        matched = self._matched(rows.select(*PLACE, "src_txn_id", *ids)).drop(*ids)
        keyed = assign_keys(matched, ["src_txn_id"], "sales_key", partitions=sort_ranges(self.staging.sales))
        loaded = F.lit(str(self.run_date)).cast("date").alias("etl_load_date")
        copied = [c for c in FACT_COLUMNS if c in rows.columns and c != "etl_load_date"]
        return _derived(assembled(rows.select(*PLACE, *copied), keyed.drop("src_txn_id"), parts).select("*", loaded))

    def share_dimensions(self, other) -> "StrictStar":
        """Reuse the date, store and promotion dimensions of another star over
        the same staging tables (both loads build them the same way)."""
        for name in ("dim_date", "dim_store", "dim_promotion"):
            if name in other.__dict__:
                self.__dict__.setdefault(name, other.__dict__[name])
        return self

    def rejects_by_reason(self) -> DataFrame:
        """Each staged row's first failing check, counted per reason.

        Membership is tested against the distinct natural keys of each
        dimension, so no staged row is multiplied; 'loaded' counts rows that
        yield at least one strict fact row.
        """
        self.prepare()
        df = self.staging.sales.select(
            "sale_date", "src_customer_id", "src_product_id", "src_store_id", "promotion_name",
            "gross_revenue", "quantity",
        )
        reasons = [
            (F.col("gross_revenue").isNull() | (F.col("gross_revenue") <= 0), "bad_revenue"),
            (F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity"),
        ]
        for i, (reason, lookup, col, _) in enumerate(self._matches()):
            ids = lookup.select("_m_id").where(F.col("_m_id").isNotNull()).distinct().withColumn(f"_hit{i}", F.lit(True))
            df = sized_join(df, ids, col, "_m_id", "left").drop("_m_id")
            reasons.append((F.col(f"_hit{i}").isNull(), reason))
        chain = None
        for cond, label in reasons:
            chain = F.when(cond, label) if chain is None else chain.when(cond, label)
        labelled = df.select(chain.otherwise("loaded").alias("reason"))
        order = F.array_position(F.array(*[F.lit(r) for r in REJECT_REASONS]), F.col("reason"))
        return labelled.groupBy("reason").agg(F.count(F.lit(1)).alias("staged_rows")).orderBy(order)


def price_sales(staging: Staging) -> DataFrame:
    """Price each staged sale line from its product's list price and cost and its
    promotion's listed discount.

    The product is the staged row with that id and the latest load date; the
    discount is that of the promotion name's first listing.  Each step is
    rounded to 2 dp; a missing product, price, promotion or quantity leaves the
    values that depend on it null.
    """
    latest = F.max(F.struct(F.col("etl_load_date"), F.col("mrp"), F.col("standard_cost")))
    products = (
        staging.products.where(F.col("src_product_id").isNotNull())
        .groupBy(F.col("src_product_id").alias("_p_id"))
        .agg(latest.alias("_p"))
        .select("_p_id", F.col("_p.mrp").alias("_mrp"), F.col("_p.standard_cost").alias("_unit_cost"))
    )
    promos = dims.dim_promotion(staging.promotions).select(
        F.col("promotion_name").alias("_pr_name"), F.col("discount_pct").alias("_disc")
    )
    sales = staging.sales.select("src_txn_id", "src_product_id", "promotion_name", "quantity")
    j = sized_join(sales, products, "src_product_id", "_p_id", "left")
    j = sized_join(j, promos, "promotion_name", "_pr_name", "left")
    hundred = F.lit(100).cast("decimal(3,0)")
    unit_price = F.round(F.col("_mrp") * (F.lit(1).cast("decimal(1,0)") - F.col("_disc") / hundred), 2)
    priced = j.select(
        "src_txn_id",
        F.col("_disc").alias("discount_pct"),
        unit_price.try_cast("decimal(12,2)").alias("unit_price"),
        "quantity", "_unit_cost",
    )
    revenue = F.round(F.col("unit_price") * F.col("quantity"), 2).try_cast("decimal(14,2)")
    cost = F.round(F.col("_unit_cost") * F.col("quantity"), 2).try_cast("decimal(14,2)")
    out = priced.select(
        "src_txn_id", "discount_pct", "unit_price", revenue.alias("gross_revenue"), cost.alias("standard_cost")
    )
    return out.select(
        "*", F.round(F.col("gross_revenue") - F.col("standard_cost"), 2).try_cast("decimal(14,2)").alias("gross_profit")
    )

