"""Text cleaning expressions for staging values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters stripped from both ends of cleaned text: space, tab, no-break space.
PAD_CHARS = " \t\u00a0"


def clean(c) -> Column:
    """Strip spaces, tabs and no-break spaces from both ends; inner text is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(PAD_CHARS))
