"""The default (lenient) star: dimensions plus a fact row for every staged sale.

:class:`LenientStar` builds the five dimensions once, checkpointed, and hands
out sales rows joined only to the dimensions a report needs.  Each dimension
contributes its surrogate key and any requested attributes through a single
lookup join:

* customer, product, store: the row with the highest key carrying the sale's
  natural id (its latest export); an unknown or null id takes key 1 and the
  attributes of the key-1 row;
* promotion: the exactly equal name, else key 1;
* date: the sale date's key when it lies in the calendar, else the calendar's
  first day.  Date attributes are a pure function of the date, so they are
  derived in place instead of joined.

Lookups are broadcast only after their size is measured (see
:mod:`kirana.operators.lookup`); customers and products outgrow memory at
scale and are then shuffle-joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana import schemas
from kirana.functions import calendar as cal_fn
from kirana.functions import measures as m
from kirana.functions import totals
from kirana.functions.calendar import Calendar
from kirana.operators import dimensions as dims
from kirana.operators.assembly import PLACE, assembled, placed
from kirana.operators.keys import assign_keys, known_rows, sort_ranges
from kirana.operators.lookup import can_broadcast, sized_join
from kirana.session import reliable_checkpoint
from kirana.sources.staging import Staging

#: Key given to a sale whose customer, product, store or promotion is unknown.
DEFAULT_MEMBER_KEY = 1

FACT_COLUMNS = schemas.column_names(schemas.FACT_SALES)

#: Fact columns that follow from others of the same row, so joins and sorts needn't carry them.
DERIVED = ("date_key", "profit_margin_pct", "etl_batch_id")

Attrs = Iterable[str] | Mapping[str, str]


def attribute_names(attrs: Attrs | None) -> dict[str, str]:
    """Normalise requested attributes to {dimension column: output name}."""
    if not attrs:
        return {}
    if isinstance(attrs, Mapping):
        return dict(attrs)
    return {a: a for a in attrs}


def batch_id(sale_date: Column) -> Column:
    """'BATCH_' plus the sale month as yyyy-MM; just 'BATCH_' for a null date."""
    return F.concat_ws("", F.lit("BATCH_"), F.date_format(sale_date, "yyyy-MM"))


def margin_hundredths(revenue: Column, profit: Column) -> Column:
    """100 x profit / revenue in hundredths of a percent, rounded half away from
    zero, for positive revenue; computed on whole paise in BIGINT arithmetic so
    the per-row work stays out of wide-decimal division."""
    return m.ratio_half_up(m.cents(profit) * 10000, m.cents(revenue))


def lenient_margin(revenue: Column, profit: Column) -> Column:
    """100 x profit / revenue at 2 dp when revenue is positive, else 0 (DECIMAL(6,2))."""
    pct = m.hundredths_to_pct(margin_hundredths(revenue, profit))
    return F.when(revenue > 0, pct).otherwise(F.lit(0)).try_cast("decimal(6,2)")


def calendar_date(sale_date: Column, cal: Calendar) -> Column:
    """The day whose date key a sale takes: its own date inside the calendar, else the first day."""
    start = F.lit(str(cal.start)).cast("date")
    in_calendar = sale_date.between(start, F.lit(str(cal.end)).cast("date"))
    return F.when(in_calendar, sale_date).otherwise(start)


def with_date_attributes(df: DataFrame, attrs: Mapping[str, str], cal: Calendar) -> DataFrame:
    """Sales with calendar columns (column: output name) of the day whose key they take."""
    values = cal_fn.attributes(calendar_date(F.col("sale_date"), cal), cal)
    return df.select("*", *[values[c].alias(out) for c, out in attrs.items()])


def base_sales(sales: DataFrame, cal: Calendar) -> DataFrame:
    """Staged sales with the fact's derived columns but no dimension keys yet."""
    return sales.select(
        "*",
        cal_fn.date_key(calendar_date(F.col("sale_date"), cal)).alias("date_key"),
        lenient_margin(F.col("gross_revenue"), F.col("gross_profit")).alias("profit_margin_pct"),
        batch_id(F.col("sale_date")).alias("etl_batch_id"),
    )


@dataclass
class _Dim:
    table: DataFrame
    key: str
    natural: str
    fact_id: str


@dataclass
class LenientStar:
    """The default star over one set of staging tables.

    ``as_of`` is the age reference of the customer snapshot.
    """

    staging: Staging
    calendar: Calendar = field(default_factory=Calendar)
    as_of: dt.date = dims.SNAPSHOT_AS_OF

    # ---- dimensions --------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.staging.spark, self.calendar)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer_snapshot(self.staging.customers, self.as_of)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product_snapshot(self.staging.products)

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

    def prepare(self, names) -> "LenientStar":
        """Build the named dimensions (``customer``, ``product``, ...) at once.

        Each build is a few small Spark jobs; running them from separate
        driver threads lets the scheduler overlap them instead of queueing.
        """
        todo = [f"dim_{n}" for n in names if f"dim_{n}" not in self.__dict__]
        if len(todo) > 1:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                built = dict(zip(todo, pool.map(lambda n: getattr(type(self), n).func(self), todo)))
            for name, df in built.items():
                self.__dict__.setdefault(name, df)
        return self

    def with_dimensions(self, tables: Mapping[str, DataFrame]) -> "LenientStar":
        """The same sales around the given dimensions (by table name)."""
        other = LenientStar(self.staging, self.calendar, self.as_of)
        other.__dict__.update(tables)
        return other

    def over_sales(self, sales: DataFrame) -> "LenientStar":
        """The same dimensions around another set of staged sales rows."""
        other = LenientStar(self.staging.with_sales(sales), self.calendar, self.as_of)
        for name in ("dim_date", "dim_customer", "dim_product", "dim_store", "dim_promotion"):
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    def _dim(self, name: str) -> _Dim:
        if name == "customer":
            return _Dim(self.dim_customer, "customer_key", "customer_id", "src_customer_id")
        if name == "product":
            return _Dim(self.dim_product, "product_key", "product_id", "src_product_id")
        if name == "store":
            return _Dim(self.dim_store, "store_key", "store_id", "src_store_id")
        if name == "promotion":
            return _Dim(self.dim_promotion, "promotion_key", "promotion_name", "promotion_name")
        raise ValueError(f"unknown dimension {name!r}")

    # ---- lookups -----------------------------------------------------------
    def _lookup_table(self, name: str) -> tuple[DataFrame, dict]:
        """One row per natural id: the highest key carrying it with all its
        attributes (checkpointed once per star), plus the key-1 row's
        attributes, the fallback of unknown ids."""
        cache = self.__dict__.setdefault("_lookups", {})
        if name in cache:
            return cache[name]
        d = self._dim(name)
        cols = [c for c in d.table.columns if c not in (d.key,)]
        best = F.max(F.struct(F.col(d.key), *[F.col(c) for c in cols])).alias("_best")
        lookup = (
            d.table.where(F.col(d.natural).isNotNull())
            .groupBy(F.col(d.natural).alias("_lk_id"))
            .agg(best)
            .select(
                "_lk_id",
                F.col(f"_best.{d.key}").alias("_lk_key"),
                *[F.col(f"_best.{c}").alias(f"_lk_{c}") for c in cols],
            )
        )
        lookup = reliable_checkpoint(lookup)
        row = d.table.where(F.col(d.key) == DEFAULT_MEMBER_KEY).select(*cols).first()
        default = row.asDict() if row is not None else {c: None for c in cols}
        cache[name] = (lookup, default)
        return cache[name]

    def _lookup(self, name: str, attrs: dict[str, str]) -> tuple[DataFrame, dict]:
        lookup, default = self._lookup_table(name)
        return lookup.select("_lk_id", "_lk_key", *[f"_lk_{c}" for c in attrs]), default

    def _attach(self, df: DataFrame, name: str, attrs: dict[str, str]) -> DataFrame:
        d = self._dim(name)
        lookup, default = self._lookup(name, attrs)
        types = {f.name: f.dataType for f in d.table.schema.fields}
        # A lookup has at most one row per dimension row, so a dimension whose
        # size is already known decides the join without counting again.
        rows = known_rows(d.table)
        small = None if rows is None else can_broadcast(df.sparkSession, rows, lookup.schema)
        joined = sized_join(df, lookup, d.fact_id, "_lk_id", "left", broadcast=small)
        matched = F.col("_lk_key").isNotNull()
        extra = [
            F.when(matched, F.col("_lk_key")).otherwise(F.lit(DEFAULT_MEMBER_KEY)).cast("long").alias(d.key)
        ]
        for c, out in attrs.items():
            fallback = F.lit(default.get(c)).cast(types[c])
            extra.append(F.when(matched, F.col(f"_lk_{c}")).otherwise(fallback).alias(out))
        keep = [c for c in df.columns if c not in {d.key, *attrs.values()}]
        return joined.select(*keep, *extra)

    # ---- sales rows --------------------------------------------------------
    def sales(
        self,
        customer: Attrs | None = None,
        product: Attrs | None = None,
        store: Attrs | None = None,
        promotion: Attrs | None = None,
        date: Attrs | None = None,
        keys: Iterable[str] = (),
    ) -> DataFrame:
        """Fact rows (without sales_key) joined only to the dimensions asked for.

        Each argument names dimension attributes to carry, as a list or as a
        {column: output name} map; ``keys`` names dimensions whose key alone is
        needed.  Passing an empty list still resolves that dimension's key.
        """
        df = self.staging.sales
        wanted = {"customer": customer, "product": product, "store": store, "promotion": promotion}
        for k in keys:
            if wanted.get(k) is None:
                wanted[k] = []
        self.prepare([n for n, v in wanted.items() if v is not None])
        for name in ("promotion", "store", "product", "customer"):
            if wanted[name] is not None:
                df = self._attach(df, name, attribute_names(wanted[name]))
        return with_date_attributes(base_sales(df, self.calendar), attribute_names(date), self.calendar)

    def summed_sales(
        self,
        customer: Attrs | None = None,
        product: Attrs | None = None,
        store: Attrs | None = None,
        date: Attrs | None = None,
        net: bool = True,
    ) -> DataFrame:
        """Sales added up per member and date value first, then joined to the dimensions asked for.

        Takes attributes as :meth:`sales` does and returns the columns of
        :func:`kirana.functions.totals.summed` with them; ``net`` leaves out returns.  What is
        joined grows with the members, not with the sales, and a member that holds most
        sales is one row per date value.
        """
        wanted = {n: a for n, a in (("store", store), ("product", product), ("customer", customer)) if a is not None}
        self.prepare(wanted)
        dates = attribute_names(date)
        rows = base_sales(self.staging.sales, self.calendar)
        rows = with_date_attributes(m.net(rows) if net else rows, dates, self.calendar)
        df = totals.summed(rows, *[self._dim(n).fact_id for n in wanted], *dates.values())
        for name, attrs in wanted.items():
            df = self._attach(df, name, attribute_names(attrs))
        return df

    def fact_rows(self) -> DataFrame:
        """Every staged sale with all five keys, before sales keys are assigned."""
        df = self.sales(keys=("customer", "product", "store", "promotion"))
        return df.select(*[c for c in FACT_COLUMNS if c != "sales_key"], "src_txn_id")

    @cached_property
    def fact(self) -> DataFrame:
        """The lenient fact: one row per staged sale, sales_key gapless by src_txn_id."""
        keyed = assign_keys(self.fact_rows().drop(*DERIVED), ["src_txn_id"], "sales_key",
                            partitions=sort_ranges(self.staging.sales))
        return base_sales(keyed, self.calendar).select(*FACT_COLUMNS)

    def fact_parts(self, credit: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """The ids of all sales, still to be numbered by ``src_txn_id``, and what makes the fact of them once they are.

        That fact is dealt to tasks by month (see :mod:`kirana.operators.assembly`).  ``credit`` gives sales another
        ``customer_key`` than that of the latest member; it gets their ids and dates.
        """
        self.prepare(("customer", "product", "store", "promotion"))
        rows, parts = placed(self.staging.sales)
        ids = self._attach(rows.select(*PLACE, "src_txn_id", "sale_date", "src_customer_id", "src_product_id"), "product", {})
        ids = self._attach(ids, "customer", {}) if credit is None else credit(ids)
        rows = self._attach(self._attach(rows, "promotion", {}), "store", {})
        looked_up = ("sales_key", "product_key", "customer_key", *DERIVED)
        rows = rows.select(*PLACE, *[c for c in FACT_COLUMNS if c not in looked_up])

        def whole(keyed: DataFrame) -> DataFrame:
            return base_sales(assembled(rows, keyed.drop("src_txn_id"), parts), self.calendar).select(*FACT_COLUMNS)

        return ids.select(*PLACE, "src_txn_id", "product_key", "customer_key"), whole

    def fact_by_month(self, start: int = 1, credit: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The rows of :attr:`fact` as :meth:`fact_parts` deals them, with keys from ``start``."""
        ids, whole = self.fact_parts(credit)
        keyed = assign_keys(ids, ["src_txn_id"], "sales_key", start=start, partitions=sort_ranges(self.staging.sales))
        fact = whole(keyed)
        fact.row_count = known_rows(keyed)
        return fact
