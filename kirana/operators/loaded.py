"""A star read back from written tables, ready for every report.

Reports ask a star for sales with the attributes they need.  Here the sales carry
their dimension keys already, so each attribute comes from the member with that key.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions import measures as m
from kirana.functions import totals
from kirana.functions.calendar import Calendar
from kirana.operators.lookup import can_broadcast, sized_join
from kirana.operators.star import Attrs, attribute_names, with_date_attributes


@dataclass
class LoadedStar:
    """A written fact with its dimensions (``dim_customer`` and so on, by table name)."""

    fact: DataFrame
    tables: dict[str, DataFrame]
    calendar: Calendar = field(default_factory=Calendar)
    _rows: dict[str, int] = field(default_factory=dict, repr=False)

    def dimensions(self) -> dict[str, DataFrame]:
        return self.tables

    def sales(
        self,
        customer: Attrs | None = None,
        product: Attrs | None = None,
        store: Attrs | None = None,
        promotion: Attrs | None = None,
        date: Attrs | None = None,
        keys: Iterable[str] = (),
    ) -> DataFrame:
        """Fact rows with the attributes asked for, joined only to their dimensions.

        ``keys`` is accepted as other stars do; the fact has every key.
        """
        df = self.fact
        wanted = {"promotion": promotion, "store": store, "product": product, "customer": customer}
        for name, attrs in wanted.items():
            names = attribute_names(attrs)
            if names:
                df = self._attach(df, name, names)
        return with_date_attributes(df, attribute_names(date), self.calendar)

    def summed_sales(
        self,
        customer: Attrs | None = None,
        product: Attrs | None = None,
        store: Attrs | None = None,
        date: Attrs | None = None,
        net: bool = True,
    ) -> DataFrame:
        """Sales added up per member and date value before they are joined to the dimensions asked for."""
        wanted = {n: a for n, a in (("store", store), ("product", product), ("customer", customer)) if a is not None}
        dates = attribute_names(date)
        rows = with_date_attributes(m.net(self.fact) if net else self.fact, dates, self.calendar)
        df = totals.summed(rows, *[f"{n}_key" for n in wanted], *dates.values())
        for name, attrs in wanted.items():
            if attrs:
                df = self._attach(df, name, attribute_names(attrs))
        return df

    def _attach(self, df: DataFrame, name: str, attrs: dict[str, str]) -> DataFrame:
        key = f"{name}_key"
        members = self.tables[f"dim_{name}"].select(
            F.col(key).alias("_member"), *[F.col(c).alias(f"_member_{c}") for c in attrs])
        kept = [c for c in df.columns if c not in attrs.values()]
        if name not in self._rows:
            self._rows[name] = members.count()
        small = can_broadcast(df.sparkSession, self._rows[name], members.schema)
        joined = sized_join(df, members, key, "_member", broadcast=small)
        return joined.select(*kept, *[F.col(f"_member_{c}").alias(out) for c, out in attrs.items()])
