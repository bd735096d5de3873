"""Calendar attributes of a date, as column expressions.

The date dimension is generated from these, and the same expressions can
derive a date's attributes in place when a join is not wanted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """The span and conventions of the date dimension.

    Defaults: 2020-01-01 to 2024-12-31, fiscal year starting in April and
    named for its starting year, festival season in October and November.
    """

    start: dt.date = dt.date(2020, 1, 1)
    end: dt.date = dt.date(2024, 12, 31)
    fiscal_start_month: int = 4
    festival_months: tuple[int, ...] = (10, 11)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def default_key(self) -> int:
        """Date key given to sales whose date is outside the calendar or null."""
        return self.start.year * 10000 + self.start.month * 100 + self.start.day


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def season(month: Column) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Autumn."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Autumn")
    )


def attributes(d: Column, cal: Calendar = Calendar()) -> dict[str, Column]:
    """All date-dimension attributes of ``d`` keyed by column name."""
    month = F.month(d)
    weekday_num = (F.weekday(d) + 1).cast("int")  # Monday is 1
    fiscal_offset = F.pmod(month - F.lit(cal.fiscal_start_month), F.lit(12))
    return {
        "date_key": date_key(d),
        "full_date": d,
        "day_of_week": F.date_format(d, "EEEE"),
        "day_of_week_num": weekday_num,
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "month_num": month.cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "month_short": F.date_format(d, "MMM"),
        "quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "quarter_num": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
        "year_month": F.date_format(d, "yyyy-MM"),
        "is_weekend": flag(weekday_num >= 6),
        "is_month_start": flag(F.dayofmonth(d) == 1),
        "is_month_end": flag(d == F.last_day(d)),
        "fiscal_year": F.when(month >= cal.fiscal_start_month, F.year(d))
        .otherwise(F.year(d) - 1)
        .cast("int"),
        "fiscal_quarter": F.concat(
            F.lit("FQ"), (F.floor(fiscal_offset / 3) + 1).cast("int").cast("string")
        ),
        "season": season(month),
        "is_festival_month": flag(month.isin(*cal.festival_months)),
    }
