"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from kirana.session import checkpoint_dir


def written(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet and read back: later steps neither repeat the work nor lose it with an executor."""
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
