"""Staged sales reduced to the latest version of each transaction.

Tills resend transactions and send corrections under the same id.  Counting each of them
would count revenue twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kirana.functions.text import clean


def latest_sales(sales: DataFrame) -> DataFrame:
    """One whole row for each ``src_txn_id``: that with the latest ``etl_load_date``.

    Text loses spaces, tabs and no-break spaces at its ends.  Between rows of the same day the
    greatest counts, column by column, nulls lowest, so the order of the input doesn't matter and a second
    run changes nothing.  Rows without an id are left out (:func:`without_id`).  Rows of one id are reduced
    within each task before they are shuffled, however often it was sent.
    """
    text = {f.name for f in sales.schema.fields if isinstance(f.dataType, StringType)}
    cleaned = sales.where("src_txn_id is not null").select(*(clean(c).alias(c) if c in text else F.col(c) for c in sales.columns))
    others = [c for c in sales.columns if c != "src_txn_id"]
    best = F.max(F.struct(F.col("etl_load_date").alias("day"), F.struct(*others).alias("row"))).alias("best")
    return cleaned.groupBy("src_txn_id").agg(best).select("src_txn_id", "best.row.*").select(*sales.columns)


def without_id(sales: DataFrame) -> DataFrame:
    """Rows that can't be matched to a transaction, as they were staged."""
    return sales.where("src_txn_id is null")
