"""Facts whose whole rows are shuffled once, to the task that writes their month.

Looking up a large dimension takes a shuffle, and so does numbering.  Only ids go through
those, together with the place where each staged row is stored.  The rest of the row
goes straight to its month and meets its keys there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators import keys

#: Columns that tell the task a staged row goes to, and the file and position it is stored at.
PLACE = ["_kirana_part", "_kirana_file", "_kirana_row"]


def placed(sales: DataFrame) -> tuple[DataFrame, int]:
    """``sales`` with the columns ``PLACE``, and the number of parts that they are dealt to.

    A part holds about ``RANGE_ROWS`` rows: one piece of a large month, or several small months.
    ``sales`` are rows of a table, filtered or not, each at most once.
    """
    part, file, row = PLACE
    place = [F.xxhash64("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row)]
    try:
        rows = sales.select("*", *place)
    except AnalysisException:
        # Only rows of Parquet files have a fixed place.
        rows = keys.stored(sales).select("*", *place)
    month = F.coalesce(F.year("sale_date") * 12 + F.month("sale_date"), F.lit(0))
    months, last, free = [], -1, 0
    for number, size in sorted(rows.groupBy(month).count().collect()):
        pieces = -(-size // keys.RANGE_ROWS)
        if size > free:
            months.append((number, last + 1, pieces))
            last, free = last + pieces, keys.RANGE_ROWS
        else:
            months.append((number, last, 1))
        free -= size
    dealt = sales.sparkSession.createDataFrame(months, "_month int, _first int, _pieces int")
    joined = rows.join(F.broadcast(dealt), month == F.col("_month"))
    to = (F.col("_first") + F.pmod(F.col(row), F.col("_pieces"))).cast("int")
    return joined.select(*sales.columns, to.alias(part), file, row), max(1, last + 1)


def assembled(rows: DataFrame, keyed: DataFrame, parts: int) -> DataFrame:
    """Each row of ``keyed`` with the columns that ``rows`` has at its place, in ``parts`` tasks that hold whole months or pieces of one."""
    left, right = (side.repartitionById(parts, F.col(PLACE[0])) for side in (rows, keyed))
    return left.join(right.hint("merge"), PLACE).drop(*PLACE)
