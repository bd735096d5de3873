"""Typed reads of the staging inputs.

Every table is bound to its declared schema by column name, never by
position: a missing column fails the read, extra columns are ignored, and a
column stored under a compatible type is cast.  Reads stay lazy, so filters
and column pruning reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kirana import schemas


#: CSV options for staging files: headed, text kept exactly (padding is data
#: that quality checks must see), empty fields read as null, quotes doubled inside
#: quoted fields, which may span lines.
CSV_OPTIONS = {
    "header": True,
    "inferSchema": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV export that keeps leading and trailing spaces."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


class MissingColumnError(ValueError):
    """A staging export lacks a declared column."""


def bind_schema(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        src = df[present[field.name.lower()]]
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _path(root: str, name: str, fmt: str) -> str:
    if fmt == "parquet":
        return os.path.join(root, f"{name}.parquet")
    return os.path.join(root, f"{name}.{fmt}")


def read_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", multi_line: bool = True
) -> DataFrame:
    """Read one staging table from ``root`` under its declared schema.

    ``fmt`` is ``parquet`` (the default) or ``csv`` (a headed export; values are
    read as text and cast by name, so column order in the file does not matter).
    A CSV file whose quoted fields may span lines is read by one task; with
    ``multi_line`` false, for exports without such fields, many tasks share it.
    """
    schema = schemas.STAGING[name]
    path = _path(root, name, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).option("mode", "FAILFAST").csv(path)
    else:
        raise ValueError(f"unsupported staging format {fmt!r}")
    return bind_schema(raw, schema, name)


@dataclass(frozen=True)
class Staging:
    """The raw inputs of one load, each a lazy, typed DataFrame."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    promotions: DataFrame
    region_map: DataFrame
    changes: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.sales.sparkSession

    def table(self, name: str) -> DataFrame:
        mapping = {
            "stg_sales": self.sales,
            "stg_customers": self.customers,
            "stg_products": self.products,
            "stg_stores": self.stores,
            "promotions": self.promotions,
            "region_map": self.region_map,
            "customer_changes": self.changes,
        }
        df = mapping[name]
        if df is None:
            raise ValueError(f"staging table {name} was not loaded")
        return df

    def with_sales(self, sales: DataFrame) -> "Staging":
        return Staging(
            sales, self.customers, self.products, self.stores, self.promotions,
            self.region_map, self.changes,
        )


def read_staging(
    spark: SparkSession, root: str, fmt: str = "parquet", with_changes: bool = True
) -> Staging:
    """Read every staging table found under ``root``.

    The customer change feed is optional: it is loaded when it can be read
    (on any file system Spark reaches) and ``with_changes`` is true.
    """
    changes = None
    if with_changes:
        try:
            changes = read_table(spark, root, "customer_changes", fmt)
        except AnalysisException:
            changes = None
    return Staging(
        sales=read_table(spark, root, "stg_sales", fmt),
        customers=read_table(spark, root, "stg_customers", fmt),
        products=read_table(spark, root, "stg_products", fmt),
        stores=read_table(spark, root, "stg_stores", fmt),
        promotions=read_table(spark, root, "promotions", fmt),
        region_map=read_table(spark, root, "region_map", fmt),
        changes=changes,
    )

