"""Rounding and the business measures used across the reports.

All money is summed as DECIMAL, so totals are exact under any partitioning.
Means and ratios are taken as exact decimal quotients and rounded half away
from zero (``HALF_UP`` on decimals) before the final cast to DOUBLE, so a value
that lies exactly on a rounding boundary is never nudged by binary floating
point.

Measure vocabulary:
    rows      row count (a "transaction" is one sale line)
    units     sum of quantity
    revenue   sum of gross_revenue, reported in crore (10^7 rupees)
    margin    unweighted mean of the rows' profit_margin_pct
    basket    mean gross_revenue per row
    return %  100 x sum of return_flag / rows
    discount  mean of the fact's discount_pct
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Rupees in one crore, the unit of every revenue report.
CRORE = 10_000_000
#: Divisor of the pair-revenue column of the category affinity report.
AFFINITY_DIVISOR = 10_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c, precision: int = 38, scale: int = 0) -> Column:
    return _col(c).cast(f"decimal({precision},{scale})")


def rnd(c, digits: int) -> Column:
    """Round half away from zero and return DOUBLE.

    Decimal input rounds exactly; integral input is rounded as a decimal too.
    """
    return F.round(_col(c), digits).cast("double")


def div(num, den) -> Column:
    """Exact decimal quotient, null when the divisor is zero or null."""
    return F.try_divide(_col(num), _col(den))


def per_crore(total, digits: int = 2) -> Column:
    """A rupee total expressed in crore, rounded."""
    return rnd(div(dec(total, 24, 2), F.lit(CRORE).cast("decimal(8,0)")), digits)


def share_pct(part, whole, digits: int = 2) -> Column:
    """100 x part / whole for decimal money totals."""
    num = dec(part, 24, 2) * F.lit(100).cast("decimal(3,0)")
    return rnd(div(num, dec(whole, 24, 2)), digits)


def count_pct(part, whole, digits: int = 2) -> Column:
    """100 x part / whole for counts."""
    num = dec(part, 18, 0) * F.lit(100).cast("decimal(3,0)")
    return rnd(div(num, dec(whole, 18, 0)), digits)


def cents(c) -> Column:
    """A DECIMAL(p,2) amount as whole cents (paise) in a BIGINT, exactly."""
    return (_col(c) * F.lit(100).cast("decimal(3,0)")).cast("bigint")


def ratio_half_up(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero for BIGINT operands with den > 0.

    Integer arithmetic only: sign(num) * ((2|num| + den) div (2 den)).
    """
    q = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    return F.signum(num).cast("bigint") * q


def hundredths_to_pct(q: Column) -> Column:
    """A BIGINT count of hundredths as DECIMAL(6,2); null when it does not fit."""
    return q.try_cast("decimal(8,0)") * F.lit("0.01").cast("decimal(2,2)")


# ---- aggregate expressions -------------------------------------------------

def rows() -> Column:
    return F.count(F.lit(1))


def units(col: str = "quantity") -> Column:
    return F.sum(F.col(col).cast("bigint"))


def money_sum(col: str = "gross_revenue") -> Column:
    return F.sum(col)


def exact_mean(col: str) -> Column:
    """Unrounded mean of a decimal column, nulls skipped (a decimal quotient)."""
    return div(F.sum(col), F.count(col).cast("decimal(20,0)"))


def mean(col: str, digits: int) -> Column:
    return rnd(exact_mean(col), digits)


def revenue_crore(col: str = "gross_revenue", digits: int = 2) -> Column:
    return per_crore(F.sum(col), digits)


def margin(col: str = "profit_margin_pct", digits: int = 2) -> Column:
    return mean(col, digits)


def basket(col: str = "gross_revenue", digits: int = 0) -> Column:
    return mean(col, digits)


def return_rate(col: str = "return_flag", digits: int = 2) -> Column:
    return count_pct(F.sum(F.col(col).cast("bigint")), F.count(F.lit(1)), digits)


def distinct(col: str) -> Column:
    return F.count_distinct(col)


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (null counts as false); 0 over no rows."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0).cast("bigint")), F.lit(0).cast("bigint"))


def net(df):
    """Net sales: only rows with return_flag = 0; returns are dropped, not subtracted."""
    return df.where(F.col("return_flag") == 0)
