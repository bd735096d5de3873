"""The business measures over sales that were added up before a join.

:func:`summed` adds up sales per natural id.  The other functions are those of
:mod:`kirana.functions.measures` under the same names, and give the same exact values from
the sums: totals keep the type that a direct sum has, so quotients round alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions import measures as m

#: Columns that are added up, with the type of their totals.
_TOTALS = {"gross_revenue": "decimal(24,2)", "gross_profit": "decimal(24,2)", "profit_margin_pct": "decimal(16,2)"}


def summed(sales: DataFrame, *by: str) -> DataFrame:
    """Sales per ``by``: ``lines``, ``units``, ``returned``, and each amount's total and number of values (``_n``)."""
    amounts = [(F.sum(c).alias(c), F.count(c).alias(f"{c}_n")) for c in _TOTALS]
    returned = F.sum(F.col("return_flag").cast("bigint")).alias("returned")
    return sales.groupBy(*by).agg(m.rows().alias("lines"), m.units().alias("units"), returned, *(c for pair in amounts for c in pair))


def rows() -> Column:
    return F.coalesce(F.sum("lines"), F.lit(0).cast("bigint"))


def units() -> Column:
    return F.sum("units")


def money_sum(col: str = "gross_revenue") -> Column:
    return F.sum(col).cast(_TOTALS[col])


def revenue_crore(col: str = "gross_revenue", digits: int = 2) -> Column:
    return m.per_crore(money_sum(col), digits)


def mean(col: str, digits: int) -> Column:
    return m.rnd(m.div(money_sum(col), F.sum(f"{col}_n").cast("decimal(20,0)")), digits)


def margin(digits: int = 2) -> Column:
    return mean("profit_margin_pct", digits)


def basket(digits: int = 0) -> Column:
    return mean("gross_revenue", digits)


def return_rate(digits: int = 2) -> Column:
    return m.count_pct(F.sum("returned"), F.sum("lines"), digits)
